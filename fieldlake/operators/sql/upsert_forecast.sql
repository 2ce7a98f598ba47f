-- uses: flatten_forecast_history
WITH latest AS (
    SELECT DISTINCT ON (location_name, forecast_timestamp)
           *, ['raw_weather_forecast', location_name, forecast_timestamp::VARCHAR] AS parts
    FROM flatten_forecast_history ORDER BY fetched_at DESC, response_id DESC
)
SELECT coalesce(forecast_id, regexp_replace(
           md5(array_to_string([length(p) || ':' || p FOR p IN parts], ':')),
           '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5')) AS forecast_id,
       location_name, forecast_timestamp, latest.temperature_c, latest.humidity_pct,
       latest.rain_mm_3h, latest.weather_condition, latest.raw_payload,
       fetched_at AS ingestion_timestamp
FROM latest LEFT JOIN raw_weather_forecast USING (location_name, forecast_timestamp)
UNION ALL
SELECT * FROM raw_weather_forecast ANTI JOIN latest USING (location_name, forecast_timestamp)
