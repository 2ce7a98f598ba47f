-- uses: unpivot_readings
WITH measurements AS (
    SELECT DISTINCT field_id, event_timestamp, measurement_type, unit,
           round(value, 2)::DECIMAL(10, 2) AS amount,
           [field_id, event_timestamp::VARCHAR, measurement_type, amount::VARCHAR] AS parts
    FROM unpivot_readings WHERE field_id <> '' AND event_timestamp IS NOT NULL
)
SELECT regexp_replace(md5(array_to_string([length(p) || ':' || p FOR p IN parts], ':')),
                      '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS reading_id,
       field_id, 'sensor' AS source_type, 'sensor_' || measurement_type AS source_name,
       measurement_type, amount AS value, unit, event_timestamp,
       TIMESTAMP '2024-07-10' AS ingestion_timestamp,
       printf('{"value":%s,"unit":"%s","sensor":"%s"}', amount::VARCHAR, unit, measurement_type)
           AS raw_payload
FROM measurements
