WITH named AS (
    SELECT DISTINCT field_id, event_timestamp,
           ['trusted_sensor_readings', field_id, event_timestamp::VARCHAR] AS parts
    FROM raw_sensor_readings
)
SELECT field_id, event_timestamp,
       regexp_replace(md5(array_to_string([length(p) || ':' || p FOR p IN parts], ':')),
                      '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS trusted_id
FROM named
