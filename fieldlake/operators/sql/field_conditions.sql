-- uses: pivot_readings, record_completeness, status_bands
SELECT pivot_readings.*,
       coalesce(air.status, 'unknown') AS air_temperature_status,
       coalesce(soil.status, 'unknown') AS soil_moisture_status,
       coalesce(rain.status, 'unknown') AS precipitation_status,
       reading_count, is_record_complete
FROM pivot_readings
JOIN record_completeness USING (field_id, event_timestamp)
JOIN (SELECT field_id, event_timestamp, count(*) AS reading_count
      FROM raw_sensor_readings GROUP BY ALL) USING (field_id, event_timestamp)
LEFT JOIN status_bands air
    ON air.metric = 'air_temperature' AND air_temperature_c BETWEEN air.low AND air.high
LEFT JOIN status_bands soil
    ON soil.metric = 'soil_moisture' AND soil_moisture_pct BETWEEN soil.low AND soil.high
LEFT JOIN status_bands rain
    ON rain.metric = 'precipitation' AND precipitation_mm BETWEEN rain.low AND rain.high
