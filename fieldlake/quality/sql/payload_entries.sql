-- The top-level keys of each payload that is an object, a repeated key with its last value.
SELECT DISTINCT ON (reading_id, entry.key) reading_id, entry.key AS payload_key,
       entry.value AS content,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
FROM raw_sensor_readings, LATERAL json_each(raw_payload) AS entry
WHERE json_type(raw_payload) = 'OBJECT'
ORDER BY entry.id DESC
