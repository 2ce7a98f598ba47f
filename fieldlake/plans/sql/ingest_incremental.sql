WITH no_readings AS (FROM raw_sensor_readings WHERE false),
     no_records AS (FROM trusted_sensor_readings WHERE false),
     no_forecast AS (FROM raw_weather_forecast WHERE false)
FROM (WITH raw_sensor_readings AS (FROM no_readings),
           trusted_sensor_readings AS (FROM no_records),
           raw_weather_forecast AS (FROM no_forecast)
      FROM ${refresh_all_layers})
