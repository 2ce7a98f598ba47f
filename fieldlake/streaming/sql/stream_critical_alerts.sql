-- uses: status_bands
WITH critical AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY field_id, measurement_type, status
                                         ORDER BY event_timestamp) AS previous
    FROM raw_sensor_readings
    JOIN status_bands ON metric = measurement_type AND value BETWEEN low AND high
    WHERE status LIKE 'critical%'
), numbered AS (
    SELECT *, sum(if(event_timestamp <= previous + INTERVAL 3 HOUR, 0, 1))
              OVER (PARTITION BY field_id, measurement_type, status ORDER BY event_timestamp)
              AS alert
    FROM critical
)
SELECT field_id, measurement_type, status, min(event_timestamp) AS started_at,
       max(event_timestamp) AS ended_at, count(*) AS readings,
       if(status = 'critical_low', min(value), max(value)) AS extreme_value
FROM numbered GROUP BY field_id, measurement_type, status, alert
