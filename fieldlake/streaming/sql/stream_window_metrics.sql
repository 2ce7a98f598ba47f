-- uses: metric_units
SELECT field_id, measurement_type,
       date_trunc('hour', event_timestamp) - to_hours(back) AS window_start, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM raw_sensor_readings WHERE value IS NOT NULL)
JOIN metric_units USING (measurement_type)
GROUP BY ALL
