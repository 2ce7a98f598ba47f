-- uses: series_points
WITH wanted AS (
    SELECT DISTINCT field_id, a.measurement_type AS type_a, b.measurement_type AS type_b
    FROM (SELECT DISTINCT field_id, unnest((SELECT list(measurement_type) FROM metric_units))
              AS measurement_type FROM raw_sensor_readings) a
    JOIN metric_units b ON a.measurement_type < b.measurement_type
), measured AS (
    SELECT field_id, a.measurement_type AS type_a, b.measurement_type AS type_b, count(*) AS n,
           if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1,
              corr(a.value, b.value), NULL) AS correlation
    FROM series_points a JOIN series_points b USING (field_id, event_timestamp)
    GROUP BY ALL
)
SELECT field_id, type_a, type_b, coalesce(n, 0) AS pairs, correlation
FROM wanted LEFT JOIN measured USING (field_id, type_a, type_b)
