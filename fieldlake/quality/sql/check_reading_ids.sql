-- uses: scan_sensor_csv
WITH landed AS (
    SELECT lower(reading_id) AS reading_id, count(*) AS occurrences,
           count(DISTINCT file_id) AS file_count,
           first(file_id ORDER BY landed_at, file_id) AS first_file_id
    FROM scan_sensor_csv JOIN sensor_csv_files USING (file_id)
    WHERE reading_id IS NOT NULL GROUP BY 1
)
SELECT *, reading_id IN (SELECT reading_id FROM raw_sensor_readings) AS already_stored
FROM landed WHERE occurrences > 1 OR already_stored
