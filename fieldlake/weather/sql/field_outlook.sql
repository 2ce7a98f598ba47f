-- uses: latest_field_status, upsert_forecast
SELECT field_id, soil_moisture_pct,
       coalesce(soil_moisture_status, 'unknown') AS soil_moisture_status,
       count(forecast_id) AS forecast_steps, count(*) FILTER (temperature_c > 30) AS hot_steps,
       sum(rain_mm_3h)::DECIMAL(20, 2) AS rain_mm, max(temperature_c) AS max_temperature_c,
       min(forecast_timestamp) FILTER (rain_mm_3h > 0) AS first_rain_at
FROM field_registry
LEFT JOIN latest_field_status USING (field_id)
LEFT JOIN (FROM upsert_forecast
           WHERE forecast_timestamp >= '2024-07-09' AND forecast_timestamp < '2024-07-14')
    USING (location_name)
GROUP BY ALL
