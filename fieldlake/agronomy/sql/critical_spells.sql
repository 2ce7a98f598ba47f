-- uses: series_points, status_bands
WITH marked AS (
    SELECT *, status = lag(status) OVER series
              AND event_timestamp <= lag(event_timestamp) OVER series + INTERVAL 90 MINUTE
              AS goes_on
    FROM series_points
    JOIN status_bands ON metric = measurement_type AND value BETWEEN low AND high
    WINDOW series AS (PARTITION BY field_id, measurement_type ORDER BY event_timestamp)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1))
              OVER (PARTITION BY field_id, measurement_type ORDER BY event_timestamp) AS spell
    FROM marked
)
SELECT field_id, measurement_type, min(event_timestamp) AS started_at,
       max(event_timestamp) AS ended_at, status, count(*) AS points,
       if(status = 'critical_low', min(value), max(value)) AS extreme_value
FROM numbered WHERE status LIKE 'critical%' GROUP BY field_id, measurement_type, status, spell
