-- uses: utc_records, flatten_forecast_history
WITH windows AS (
    SELECT field_id, location_name, window_start AS forecast_timestamp,
           avg(air_temperature_c) AS measured
    FROM utc_records WHERE air_temperature_c BETWEEN -50 AND 60 GROUP BY ALL
)
SELECT location_name,
       ((epoch_us(forecast_timestamp) - epoch_us(fetched_at)) // 86400000000)::INT AS lead_days,
       count(*) AS pairs, avg(temperature_c - measured) AS bias_c,
       avg(abs(temperature_c - measured)) AS mae_c,
       sqrt(avg((temperature_c - measured) ** 2)) AS rmse_c
FROM windows JOIN flatten_forecast_history USING (location_name, forecast_timestamp)
WHERE forecast_timestamp >= fetched_at AND temperature_c IS NOT NULL
GROUP BY ALL
