SELECT source_type, measurement_type, unit, count(*) AS readings,
       count(*) - count(value) AS null_values, count(DISTINCT field_id) AS field_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM raw_sensor_readings GROUP BY ALL
