-- uses: ingest_sensors_incremental, upsert_forecast
WITH trusted_sensor_readings AS (FROM ingest_sensors_incremental),
     raw_weather_forecast AS (FROM upsert_forecast)
FROM ${daily_conditions}
