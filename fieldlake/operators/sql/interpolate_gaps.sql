-- uses: series_points
WITH marks AS (
    SELECT field_id, measurement_type, unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, min(event_timestamp)), max(event_timestamp),
        INTERVAL 5 MINUTE)) AS slot
    FROM series_points WHERE measurement_type IN ('air_temperature', 'soil_moisture')
    GROUP BY field_id, measurement_type
), flanked AS (
    SELECT m.*, a.value::DOUBLE AS earlier, b.value::DOUBLE AS later,
           epoch_us(slot) - epoch_us(a.event_timestamp) AS elapsed,
           epoch_us(b.event_timestamp) - epoch_us(a.event_timestamp) AS gap
    FROM marks m
    ASOF JOIN series_points a ON m.field_id = a.field_id
        AND m.measurement_type = a.measurement_type AND slot >= a.event_timestamp
    ASOF JOIN series_points b ON m.field_id = b.field_id
        AND m.measurement_type = b.measurement_type AND slot <= b.event_timestamp
)
SELECT field_id, measurement_type, slot,
       CASE WHEN gap = 0 THEN earlier
            WHEN gap <= 5400000000 THEN earlier + (later - earlier) * elapsed / gap END AS value,
       CASE WHEN gap = 0 THEN 'observed'
            WHEN gap <= 5400000000 THEN 'interpolated' ELSE 'missing' END AS origin
FROM flanked
