-- uses: load_csv_to_database
WITH no_records AS (FROM trusted_sensor_readings WHERE false)
FROM (WITH raw_sensor_readings AS (FROM load_csv_to_database),
           trusted_sensor_readings AS (FROM no_records)
      FROM ${upsert_trusted})
