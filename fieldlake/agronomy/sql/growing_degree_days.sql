-- uses: series_points
WITH days AS (
    SELECT field_id, event_timestamp::DATE AS event_date, min(value) AS min_c, max(value) AS max_c,
           ((least(greatest(min_c, 10), 30) + least(greatest(max_c, 10), 30)) * 0.5
            - 10)::DECIMAL(6, 3) AS gdd
    FROM series_points LEFT JOIN field_registry USING (field_id)
    WHERE measurement_type = 'air_temperature' AND (event_date < sown_on) IS NOT TRUE
    GROUP BY 1, 2
)
SELECT *,
       sum(gdd) OVER (PARTITION BY field_id ORDER BY event_date)::DECIMAL(16, 3) AS cumulative_gdd
FROM days
