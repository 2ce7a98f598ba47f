-- uses: unpivot_readings
WITH overflows AS (
    SELECT export_id, count(*) AS cells, first(value ORDER BY abs(value) DESC, value DESC) AS worst
    FROM unpivot_readings JOIN metric_units USING (measurement_type)
    WHERE abs(round(value, 2)) >= overflow_at GROUP BY ALL
)
SELECT export_id, count(*) AS row_count, coalesce(cells, 0) AS overflow_cells, worst AS worst_value,
       if(cells IS NULL, row_count, 0) AS rows_written
FROM logger_exports LEFT JOIN overflows USING (export_id)
GROUP BY export_id, cells, worst
