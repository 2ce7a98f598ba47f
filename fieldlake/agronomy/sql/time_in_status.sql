-- uses: field_conditions
WITH held AS (
    SELECT field_id, air_temperature_status AS air_temperature,
           soil_moisture_status AS soil_moisture, event_timestamp AS since,
           least(since + INTERVAL 60 MINUTE, coalesce(
               lead(since) OVER (PARTITION BY field_id ORDER BY since),
               since + INTERVAL 5 MINUTE)) AS till
    FROM field_conditions
), split AS (
    SELECT *, unnest(list_distinct([since::DATE, till::DATE])) AS event_date
    FROM (UNPIVOT held ON air_temperature, soil_moisture INTO NAME measurement_type VALUE status)
)
SELECT field_id, event_date, measurement_type, status,
       sum(epoch_us(least(till, event_date + INTERVAL 1 DAY))
           - epoch_us(greatest(since, event_date::TIMESTAMP))) / 60000000 AS minutes
FROM split GROUP BY ALL HAVING minutes > 0
