-- uses: check_forecast_responses, flatten_forecast_history
WITH fetches AS (
    SELECT DISTINCT response_id, location_name, time_bucket(INTERVAL 3 HOUR, fetched_at) AS run_at,
           response_id IN (SELECT response_id FROM check_forecast_responses) AS refused,
           response_id IN (SELECT response_id FROM flatten_forecast_history) AS usable
    FROM forecast_responses WHERE location_name IS NOT NULL
), runs AS (
    SELECT location_name,
           unnest(generate_series(min(run_at), max(run_at), INTERVAL 3 HOUR)) AS run_at
    FROM fetches GROUP BY location_name
)
SELECT location_name, run_at, count(response_id) AS responses,
       CASE WHEN responses = 0 THEN 'not_fetched' WHEN bool_and(refused) THEN 'refused'
            ELSE 'empty' END AS reason
FROM runs LEFT JOIN fetches USING (location_name, run_at)
GROUP BY 1, 2 HAVING bool_or(usable) IS NOT TRUE
