SELECT field_id, event_timestamp, measurement_type, count(*) AS reading_count,
       min(value) AS min_value, max(value) AS max_value,
       first(value ORDER BY ingestion_timestamp DESC NULLS LAST, reading_id DESC) AS latest_value,
       latest_value < max_value AS correction_lost
FROM raw_sensor_readings WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT value) > 1
