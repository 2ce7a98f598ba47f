-- uses: payload_entries
WITH sent AS (
    SELECT *, content ->> '$' AS spelled FROM payload_entries WHERE json_type <> 'null'
)
SELECT r.reading_id, field_id,
       CASE WHEN raw_payload IS NULL THEN 'no_payload'
            WHEN json_type(raw_payload) <> 'OBJECT' THEN 'not_object'
            WHEN v.json_type <> 'number' THEN 'value_not_number'
            WHEN (v.spelled IS NOT NULL AND value IS NULL)
                 OR TRY_CAST(v.spelled AS DECIMAL(10, 2)) IS DISTINCT FROM value
                THEN 'value_differs'
            WHEN u.json_type <> 'string' OR u.spelled IS DISTINCT FROM unit THEN 'unit_differs'
            WHEN s.json_type <> 'string' OR s.spelled IS DISTINCT FROM measurement_type
                THEN 'type_differs'
       END AS finding
FROM raw_sensor_readings r
LEFT JOIN sent v ON v.reading_id = r.reading_id AND v.payload_key = 'value'
LEFT JOIN sent u ON u.reading_id = r.reading_id AND u.payload_key = 'unit'
LEFT JOIN sent s ON s.reading_id = r.reading_id AND s.payload_key = 'sensor'
WHERE finding IS NOT NULL
