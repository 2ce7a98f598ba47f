-- uses: loaded_files, flatten_forecast_history
WITH inputs AS (
    SELECT 'sensor' AS feed, file_id AS input_id, landed_at AS arrived_at,
           file_id IN (FROM loaded_files) AS loaded, len(records) AS size
    FROM sensor_csv_files JOIN csv_files USING (file_id)
    UNION
    SELECT 'forecast', response_id, fetched_at,
           response_id NOT IN (SELECT response_id FROM check_forecast_responses),
           (SELECT count(*) FROM flatten_forecast_history h WHERE h.response_id = r.response_id)
    FROM forecast_responses r
)
SELECT feed, input_id, if(arrived_at < '2024-07-08 12:00:00', 1, 2) AS run_no,
       if(loaded, 'loaded', 'refused') AS outcome, if(loaded, size, 0) AS rows_loaded
FROM inputs
