-- uses: series_points
WITH RECURSIVE passes(field_id, measurement_type, points, survivors, settled) AS (
    SELECT field_id, measurement_type, count(*), list((value * 100)::HUGEINT), false
    FROM series_points WHERE measurement_type NOT IN ('precipitation', 'solar_radiation')
    GROUP BY 1, 2
    UNION ALL
    SELECT field_id, measurement_type, points, list(x) FILTER (normal), bool_and(normal)
    FROM (
        SELECT *, count(*) OVER series AS n, sum(x) OVER series AS total,
               4 * (n * x - total) * (n * x - total)
               <= 49 * (n * sum(x * x) OVER series - total * total) AS normal
        FROM (SELECT field_id, measurement_type, points, unnest(survivors) AS x
              FROM passes WHERE NOT settled)
        WINDOW series AS (PARTITION BY field_id, measurement_type))
    GROUP BY 1, 2, 3
)
SELECT field_id, measurement_type, len(survivors) AS kept, points - kept AS dropped,
       list_avg(survivors) / 100 AS mean_value, list_stddev_pop(survivors) / 100 AS stddev_value
FROM passes WHERE settled
