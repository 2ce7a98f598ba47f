-- uses: sensor_forecast_comparison
SELECT field_id,
       count(*) FILTER (rain_mm_3h >= 0.5 AND measured_rain_mm >= 0.5) AS hits,
       count(*) FILTER (rain_mm_3h < 0.5 AND measured_rain_mm >= 0.5) AS misses,
       count(*) FILTER (rain_mm_3h >= 0.5 AND measured_rain_mm < 0.5) AS false_alarms,
       count(*) - hits - misses - false_alarms AS correct_dry,
       hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM sensor_forecast_comparison WHERE rain_error_mm IS NOT NULL GROUP BY field_id
