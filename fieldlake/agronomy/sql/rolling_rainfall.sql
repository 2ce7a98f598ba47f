-- uses: pivot_readings
WITH days AS (
    SELECT field_id, event_timestamp::DATE AS event_date,
           (sum(precipitation_mm) FILTER (precipitation_mm >= 0))::DECIMAL(20, 2) AS rain
    FROM pivot_readings GROUP BY ALL
), calendar AS (
    SELECT field_id,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS today
    FROM days GROUP BY field_id
)
SELECT field_id, today AS event_date, max(rain) FILTER (days.event_date = today) AS rain_mm,
       (sum(rain) FILTER (today - days.event_date < 3))::DECIMAL(20, 2) AS rain_3d_mm,
       (sum(rain) FILTER (today - days.event_date < 7))::DECIMAL(20, 2) AS rain_7d_mm,
       (min(today - days.event_date) FILTER (rain >= 1))::INT AS days_since_rain
FROM calendar JOIN days USING (field_id)
WHERE days.event_date <= today
GROUP BY field_id, today
