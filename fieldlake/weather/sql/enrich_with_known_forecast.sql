-- uses: utc_records, flatten_forecast_history
SELECT DISTINCT ON (field_id, event_timestamp) field_id, event_timestamp, air_temperature_c,
       precipitation_mm, response_id, temperature_c, rain_mm_3h
FROM utc_records r
LEFT JOIN flatten_forecast_history h ON h.location_name = r.location_name
    AND forecast_timestamp = window_start AND fetched_at + INTERVAL 24 HOUR <= utc
ORDER BY fetched_at DESC, response_id DESC
