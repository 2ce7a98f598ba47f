-- Every status with the lowest and highest value, in hundredths, that it covers.
SELECT * FROM (VALUES
    ('air_temperature', 'critical_low', -99999999.99, 14.99),
    ('air_temperature', 'alert_low', 15.00, 19.99),
    ('air_temperature', 'ideal', 20.00, 30.00),
    ('air_temperature', 'alert_high', 30.01, 35.00),
    ('air_temperature', 'critical_high', 35.01, 99999999.99),
    ('soil_moisture', 'critical_low', -99999999.99, 39.99),
    ('soil_moisture', 'alert_low', 40.00, 59.99),
    ('soil_moisture', 'ideal', 60.00, 80.00),
    ('soil_moisture', 'critical_high', 80.01, 99999999.99),
    ('precipitation', 'dry', 0.00, 0.00),
    ('precipitation', 'light_rain', 0.01, 10.00),
    ('precipitation', 'heavy_rain', 10.01, 99999999.99)
) AS bands(metric, status, low, high)
