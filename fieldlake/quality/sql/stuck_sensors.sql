-- uses: series_points
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY field_id, measurement_type ORDER BY event_timestamp)
              - row_number() OVER (PARTITION BY field_id, measurement_type, value
                                   ORDER BY event_timestamp) AS run
    FROM series_points WHERE measurement_type NOT IN ('precipitation', 'solar_radiation')
)
SELECT field_id, measurement_type, min(event_timestamp) AS started_at,
       max(event_timestamp) AS ended_at, count(*) AS points, value
FROM numbered GROUP BY field_id, measurement_type, value, run HAVING points >= 12
