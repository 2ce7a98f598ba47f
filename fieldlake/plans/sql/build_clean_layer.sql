-- uses: assign_phenological_phase
WITH tidied AS (
    SELECT * REPLACE (lower(trim(measurement_type, ' ')) AS measurement_type)
    FROM raw_sensor_readings
), screened AS (
    SELECT field_id, event_timestamp, measurement_type,
           CASE WHEN outcome IS NULL THEN 'unknown_type'
                WHEN tidied.value IS NULL THEN 'no_value'
                WHEN outcome = 'unknown_unit' THEN 'unknown_unit'
                WHEN standard_value < if(standard_unit = '°C', -50, 0)
                  OR standard_value > CASE standard_unit WHEN '°C' THEN 60 WHEN '%' THEN 100
                                                         WHEN 'mm' THEN 200 ELSE 1500 END
                    THEN 'implausible' END AS reason,
           if(reason IS NULL, standard_value, NULL) AS value
    FROM tidied
    LEFT JOIN (WITH raw_sensor_readings AS (FROM tidied) FROM ${normalize_units})
        USING (reading_id, measurement_type)
), tallies AS (
    SELECT field_id, event_timestamp,
           count(*) FILTER (reason IS NULL) AS accepted,
           count(*) FILTER (reason = 'unknown_type') AS unknown_type,
           count(*) FILTER (reason = 'no_value') AS no_value,
           count(*) FILTER (reason = 'unknown_unit') AS unknown_unit,
           count(*) FILTER (reason = 'implausible') AS implausible
    FROM screened GROUP BY ALL
)
SELECT field_id, event_timestamp, location_name, phenological_phase,
       COLUMNS('_(c|pct)$')::DECIMAL(5, 2), COLUMNS('_(mm|wm2)$')::DECIMAL(6, 2),
       COLUMNS('_status$'), accepted, unknown_type, no_value, unknown_unit, implausible
FROM (WITH raw_sensor_readings AS (FROM screened) FROM ${field_conditions})
JOIN tallies USING (field_id, event_timestamp)
JOIN assign_phenological_phase USING (field_id, event_timestamp)
LEFT JOIN field_registry USING (field_id)
