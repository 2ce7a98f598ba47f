-- uses: pivot_readings
WITH slots AS (
    SELECT field_id, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS slot,
           max(COLUMNS(* EXCLUDE (field_id, event_timestamp))), count(*) AS merged_times
    FROM pivot_readings GROUP BY 1, 2
), flags AS (
    SELECT field_id, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS slot,
           count(DISTINCT measurement_type) = 6 AS is_record_complete
    FROM raw_sensor_readings GROUP BY ALL
)
SELECT * FROM slots JOIN flags USING (field_id, slot)
