-- uses: series_points, build_reading_envelope
SELECT field_id, event_timestamp, measurement_type, max(value) AS value
FROM (FROM series_points UNION ALL BY NAME FROM build_reading_envelope)
JOIN metric_units USING (measurement_type)
GROUP BY ALL HAVING abs(max(value)) >= max(overflow_at)
