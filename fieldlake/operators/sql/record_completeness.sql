SELECT field_id, event_timestamp, count(DISTINCT measurement_type) = 6 AS is_record_complete
FROM raw_sensor_readings
GROUP BY ALL
