-- uses: pivot_readings
WITH days AS (
    SELECT field_id, event_timestamp::DATE AS event_date, count(*) AS records,
           count(*) FILTER (air_temperature_c NOT BETWEEN 15 AND 35
                            OR soil_moisture_pct NOT BETWEEN 40 AND 80) AS critical_records
    FROM pivot_readings GROUP BY ALL
)
SELECT location_name, event_date,
       row_number() OVER (PARTITION BY location_name, event_date ORDER BY
           critical_records / records DESC, critical_records DESC, field_id)::INT AS place,
       field_id, records, critical_records
FROM days JOIN field_registry USING (field_id)
WHERE location_name IS NOT NULL AND critical_records > 0
QUALIFY place <= 3
