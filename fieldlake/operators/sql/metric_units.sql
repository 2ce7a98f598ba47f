-- The known measurement types, their standard units, and the magnitude that overflows TRUSTED.
SELECT * FROM (VALUES
    ('air_temperature', '°C', 1000), ('air_humidity', '%', 1000),
    ('soil_temperature', '°C', 1000), ('soil_moisture', '%', 1000),
    ('precipitation', 'mm', 10000), ('solar_radiation', 'W/m²', 10000)
) AS known(measurement_type, standard_unit, overflow_at)
