-- uses: metric_units
WITH records AS (
    SELECT field_id, event_timestamp, list_sort(list(DISTINCT measurement_type)) AS seen,
           coalesce(list(measurement_type) FILTER (value IS NOT NULL), []) AS valued,
           (SELECT list(measurement_type ORDER BY measurement_type) FROM metric_units) AS known
    FROM raw_sensor_readings GROUP BY 1, 2
)
SELECT field_id, event_timestamp,
       array_to_string([t FOR t IN known IF t NOT IN seen], ',') AS missing_types,
       array_to_string([t FOR t IN known IF t IN seen AND t NOT IN valued], ',') AS null_types,
       array_to_string([t FOR t IN seen IF t NOT IN known], ',') AS unknown_types,
       len(seen) = 6 AS is_record_complete,
       is_record_complete <> list_has_all(valued, known) AS flag_misleads
FROM records WHERE NOT list_has_all(valued, known) OR seen <> known
