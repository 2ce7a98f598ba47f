SELECT * FROM raw_sensor_readings
