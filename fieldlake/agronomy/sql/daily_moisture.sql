-- Each registered field's mean soil moisture per day.
-- uses: series_points
SELECT field_registry.*, event_timestamp::DATE AS event_date, avg(value) AS moisture
FROM series_points JOIN field_registry USING (field_id)
WHERE measurement_type = 'soil_moisture'
GROUP BY ALL
