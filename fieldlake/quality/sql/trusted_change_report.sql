-- uses: pivot_readings
WITH fresh AS (
    SELECT field_id, event_timestamp, list_value(*COLUMNS('_(c|pct|mm|wm2)$')) AS later
    FROM pivot_readings
), kept AS (
    SELECT field_id, event_timestamp, list_value(*COLUMNS('_(c|pct|mm|wm2)$')) AS earlier
    FROM trusted_sensor_readings
), cells AS (
    SELECT *, earlier IS NOT NULL AND later IS NOT NULL AS is_match, unnest(range(1, 7)) AS i
    FROM fresh FULL JOIN kept USING (field_id, event_timestamp)
)
SELECT field_id, event_timestamp::DATE AS event_date,
       count(*) FILTER (i = 1 AND earlier IS NULL) AS inserts,
       count(*) FILTER (i = 1 AND is_match) AS updates,
       count(*) FILTER (i = 1 AND later IS NULL) AS stored_only,
       count(*) FILTER (is_match AND earlier[i] IS DISTINCT FROM later[i]) AS changed_cells,
       count(*) FILTER (is_match AND earlier[i] IS NOT NULL AND later[i] IS NULL) AS nulled_cells
FROM cells GROUP BY ALL
