-- uses: loaded_files
WITH faults AS (
    SELECT DISTINCT ON (file_id) file_id,
           if(record_no = 0, rule, printf('%s in %s of record %d', rule, column_name, record_no))
               AS fault
    FROM check_sensor_files
    ORDER BY record_no, list_position(
        ['reading_id', 'field_id', 'source_type', 'source_name', 'measurement_type', 'value',
         'unit', 'event_timestamp', 'ingestion_timestamp', 'raw_payload'], column_name)
)
SELECT file_id, file_name, landed_at, if(readable, len(csv_files.records), 0) AS records,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN file_id IN (SELECT file_id FROM scan_sensor_csv
                             GROUP BY file_id, lower(reading_id) HAVING count(*) > 1)
                THEN 'reading_id repeats within the file'
            WHEN file_id NOT IN (FROM loaded_files) THEN 'reading_id is already stored'
       END AS reason
FROM sensor_csv_files JOIN csv_files USING (file_id) LEFT JOIN faults USING (file_id)
