SELECT * FROM raw_sensor_readings
WHERE event_timestamp >= '2024-07-06 06:00:00' AND event_timestamp < '2024-07-07 18:00:00'
  AND measurement_type IN ('soil_moisture', 'precipitation')
