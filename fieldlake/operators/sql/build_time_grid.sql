WITH grid AS (
    SELECT field_id, unnest(generate_series(
        min(event_timestamp), max(event_timestamp), INTERVAL 5 MINUTE)) AS slot
    FROM raw_sensor_readings GROUP BY field_id
), counts AS (
    SELECT r.field_id, slot, count(*) AS readings
    FROM raw_sensor_readings r
    ASOF JOIN grid ON r.field_id = grid.field_id AND event_timestamp >= slot
    GROUP BY ALL
)
SELECT field_id, slot, coalesce(readings, 0) AS reading_count, readings IS NOT NULL AS observed
FROM grid LEFT JOIN counts USING (field_id, slot)
