-- uses: rain_events, series_points
SELECT e.field_id, started_at, total_mm,
       arg_max(value, event_timestamp) FILTER (event_timestamp < started_at) AS moisture_before,
       max(value) FILTER (event_timestamp >= started_at) AS moisture_peak,
       first(event_timestamp ORDER BY value DESC, event_timestamp)
           FILTER (event_timestamp >= started_at) AS peak_at,
       moisture_peak - moisture_before AS rise
FROM rain_events e
LEFT JOIN series_points p ON p.field_id = e.field_id AND measurement_type = 'soil_moisture'
    AND event_timestamp BETWEEN started_at - INTERVAL 3 HOUR AND ended_at + INTERVAL 12 HOUR
GROUP BY 1, 2, 3
