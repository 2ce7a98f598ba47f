-- uses: series_points
SELECT *, list_sort(list(value) OVER around)[3] AS local_median
FROM series_points WHERE measurement_type NOT IN ('precipitation', 'solar_radiation')
WINDOW around AS (PARTITION BY field_id, measurement_type ORDER BY event_timestamp
                  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER around = 5 AND abs(value - local_median) > 10
