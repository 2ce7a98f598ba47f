-- Each field's days in the stored TRUSTED table, beside the stored forecast.
WITH measured AS (
    SELECT field_id, event_timestamp::DATE AS event_date, count(*) AS records,
           count(*) FILTER (is_record_complete) AS complete_records,
           count(*) FILTER (list_has_any([air_temperature_status, soil_moisture_status],
                                         ['critical_low', 'critical_high'])) AS critical_records,
           max(air_temperature_c) AS max_air_temperature_c,
           (sum(precipitation_mm) FILTER (precipitation_mm >= 0))::DECIMAL(20, 2) AS rain_mm
    FROM trusted_sensor_readings GROUP BY ALL
), expected AS (
    SELECT field_id, (forecast_timestamp + to_minutes(utc_offset_minutes))::DATE AS event_date,
           max(temperature_c) AS forecast_max_temperature_c,
           sum(rain_mm_3h)::DECIMAL(20, 2) AS forecast_rain_mm
    FROM field_registry JOIN raw_weather_forecast USING (location_name) GROUP BY ALL
)
SELECT * FROM measured LEFT JOIN expected USING (field_id, event_date)
