-- uses: check_sensor_files
SELECT * FROM check_sensor_files WHERE rule NOT IN ('not_null', 'unreadable')
