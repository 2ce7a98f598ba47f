-- uses: utc_records, upsert_forecast
WITH windows AS (
    SELECT field_id, window_start, location_name, avg(air_temperature_c) AS measured_temperature_c,
           avg(air_humidity_pct) AS measured_humidity_pct,
           (sum(precipitation_mm) FILTER (precipitation_mm >= 0))::DECIMAL(20, 2)
               AS measured_rain_mm
    FROM utc_records WHERE window_start IS NOT NULL GROUP BY ALL
)
SELECT w.* EXCLUDE (location_name), temperature_c, humidity_pct, rain_mm_3h, weather_condition,
       (rain_mm_3h - measured_rain_mm)::DECIMAL(20, 2) AS rain_error_mm
FROM windows w
LEFT JOIN upsert_forecast f
    ON f.location_name = w.location_name AND forecast_timestamp = window_start
