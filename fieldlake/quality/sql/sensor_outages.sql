-- uses: series_points
WITH silences AS (
    SELECT field_id, measurement_type, event_timestamp AS last_seen,
           lead(event_timestamp) OVER (PARTITION BY field_id, measurement_type
                                       ORDER BY event_timestamp) AS next_seen,
           epoch_us(coalesce(next_seen, (SELECT max(event_timestamp) FROM raw_sensor_readings)))
           - epoch_us(last_seen) AS micros
    FROM series_points
)
SELECT * EXCLUDE (micros), micros // 60000000 AS silent_minutes
FROM silences WHERE micros > 5400000000
