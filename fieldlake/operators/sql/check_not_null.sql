-- uses: check_sensor_files
SELECT * EXCLUDE (cell) FROM check_sensor_files WHERE rule = 'not_null'
