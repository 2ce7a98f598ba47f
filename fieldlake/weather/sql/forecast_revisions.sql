-- uses: flatten_forecast_history
WITH versions AS (
    SELECT location_name, forecast_timestamp,
           list(temperature_c ORDER BY fetched_at, response_id) AS warmth,
           list(rain_mm_3h > 0 ORDER BY fetched_at, response_id) AS wet
    FROM flatten_forecast_history GROUP BY ALL
)
SELECT location_name, forecast_timestamp, len(warmth) AS versions,
       warmth[1] AS first_temperature_c, warmth[-1] AS last_temperature_c,
       list_max([abs(warmth[i + 1] - warmth[i]) FOR i IN range(1, len(warmth))]) AS largest_step_c,
       len([i FOR i IN range(1, len(wet)) IF wet[i + 1] <> wet[i]]) AS rain_flips
FROM versions
