-- One point per sensor of a known type and time: its largest value.
-- uses: metric_units
SELECT field_id, measurement_type, event_timestamp, max(value) AS value
FROM raw_sensor_readings JOIN metric_units USING (measurement_type)
WHERE value IS NOT NULL
GROUP BY ALL
