-- uses: loaded_files, coerce_decimals
SELECT * FROM raw_sensor_readings
UNION ALL
SELECT lower(reading_id), field_id, source_type, source_name, measurement_type, rounded.value, unit,
       TRY_CAST(event_timestamp AS TIMESTAMP), TRY_CAST(ingestion_timestamp AS TIMESTAMP),
       raw_payload
FROM scan_sensor_csv
JOIN loaded_files USING (file_id)
JOIN coerce_decimals rounded USING (file_id, record_no)
