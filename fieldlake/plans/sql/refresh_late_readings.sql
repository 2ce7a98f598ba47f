-- uses: field_conditions
WITH old_readings AS (
    FROM raw_sensor_readings WHERE ingestion_timestamp < '2024-07-07'
), earlier AS (
    WITH raw_sensor_readings AS (FROM old_readings)
    SELECT field_id, event_timestamp, reading_count AS old_count,
           struct_pack(*COLUMNS('_(c|pct|mm|wm2|complete)$')) AS old_state
    FROM ${field_conditions}
), later AS (
    SELECT *, struct_pack(*COLUMNS('_(c|pct|mm|wm2|complete)$')) AS new_state FROM field_conditions
)
SELECT later.* EXCLUDE (reading_count, new_state),
       CASE WHEN old_count IS NULL THEN 'inserted'
            WHEN old_state IS DISTINCT FROM new_state THEN 'changed' ELSE 'same' END AS effect
FROM later LEFT JOIN earlier USING (field_id, event_timestamp)
WHERE reading_count > coalesce(old_count, 0)
