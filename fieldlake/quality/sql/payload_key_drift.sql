-- uses: payload_entries
SELECT event_timestamp::DATE AS event_date, payload_key, json_type, count(*) AS readings,
       count(DISTINCT field_id) AS field_count
FROM raw_sensor_readings JOIN payload_entries USING (reading_id)
GROUP BY ALL
