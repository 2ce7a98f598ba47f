-- uses: metric_units
WITH classified AS (
    SELECT *, CASE WHEN unit IS NULL THEN 'assumed'
                   WHEN unit = standard_unit THEN 'standard'
                   WHEN (unit, standard_unit) IN (('°F', '°C'), ('in', 'mm'), ('kW/m²', 'W/m²'))
                       THEN 'converted'
                   ELSE 'unknown_unit' END AS outcome
    FROM raw_sensor_readings JOIN metric_units USING (measurement_type)
)
SELECT reading_id, measurement_type,
       CASE WHEN outcome = 'unknown_unit' THEN NULL
            WHEN unit = '°F' THEN ((value - 32) * 5 / 9)::DECIMAL(14, 2)
            WHEN unit = 'in' THEN round(value * 25.4, 2)::DECIMAL(14, 2)
            WHEN unit = 'kW/m²' THEN (value * 1000)::DECIMAL(14, 2)
            ELSE value END AS standard_value,
       standard_unit, outcome
FROM classified
