SELECT field_id, event_timestamp, count(*) AS row_count, count(DISTINCT export_id) AS export_count,
       count(DISTINCT [air_temperature_c, air_humidity_pct, soil_temperature_c, soil_moisture_pct,
                       precipitation_mm, solar_radiation_wm2]) AS versions
FROM logger_exports
WHERE field_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL HAVING row_count > 1
