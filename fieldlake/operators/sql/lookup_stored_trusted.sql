SELECT 'by_field' AS lookup, * FROM trusted_sensor_readings
WHERE field_id IN ('FIELD_0000001', 'FIELD_0000004')
  AND event_timestamp >= '2024-06-23 18:00:00' AND event_timestamp < '2024-07-07 06:00:00'
UNION ALL
SELECT 'by_status', * FROM trusted_sensor_readings
WHERE soil_moisture_status IN ('critical_high', 'high')
