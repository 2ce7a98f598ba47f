WITH lags AS (
    SELECT field_id, event_timestamp::DATE AS event_date,
           floor((epoch_us(ingestion_timestamp) - epoch_us(event_timestamp)) * 0.000001)::BIGINT
               AS lag_s
    FROM raw_sensor_readings
), days AS (
    SELECT field_id, event_date, count(*) AS readings, count(*) - count(lag_s) AS unstamped,
           count(*) FILTER (lag_s < 0) AS early, count(*) FILTER (lag_s > 21600) AS late,
           list(lag_s ORDER BY lag_s) FILTER (lag_s IS NOT NULL) AS ranked
    FROM lags GROUP BY ALL
)
SELECT * EXCLUDE (ranked), ranked[(len(ranked) + 1) // 2] AS median_lag_s,
       ranked[(95 * len(ranked) + 99) // 100] AS p95_lag_s, ranked[-1] AS max_lag_s
FROM days
