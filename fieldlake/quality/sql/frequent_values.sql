-- uses: metric_units
SELECT field_id, measurement_type, value,
       (sum(count(*)) OVER (PARTITION BY field_id, measurement_type))::BIGINT AS readings,
       count(*) AS occurrences
FROM raw_sensor_readings JOIN metric_units USING (measurement_type)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY readings >= 50 AND occurrences * 20 >= readings
