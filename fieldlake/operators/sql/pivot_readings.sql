SELECT field_id, event_timestamp,
       max(value) FILTER (measurement_type = 'air_temperature') AS air_temperature_c,
       max(value) FILTER (measurement_type = 'air_humidity') AS air_humidity_pct,
       max(value) FILTER (measurement_type = 'soil_temperature') AS soil_temperature_c,
       max(value) FILTER (measurement_type = 'soil_moisture') AS soil_moisture_pct,
       max(value) FILTER (measurement_type = 'precipitation') AS precipitation_mm,
       max(value) FILTER (measurement_type = 'solar_radiation') AS solar_radiation_wm2
FROM raw_sensor_readings
GROUP BY ALL
