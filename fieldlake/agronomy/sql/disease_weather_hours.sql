-- uses: pivot_readings
WITH hours AS (
    SELECT field_id, date_trunc('hour', event_timestamp) AS clock_hour,
           avg(air_humidity_pct) >= 90 AND avg(air_temperature_c) BETWEEN 15 AND 28 AS favourable
    FROM pivot_readings
    GROUP BY ALL HAVING count(air_humidity_pct) > 0 AND count(air_temperature_c) > 0
), grouped AS (
    SELECT *, clock_hour - to_hours(
        row_number() OVER (PARTITION BY field_id, favourable ORDER BY clock_hour)) AS run
    FROM hours
), counted AS (
    SELECT *,
           row_number() OVER (PARTITION BY field_id, favourable, run ORDER BY clock_hour) AS so_far
    FROM grouped
)
SELECT field_id, clock_hour::DATE AS event_date, count(*)::INT AS observed_hours,
       (count(*) FILTER (favourable))::INT AS favourable_hours,
       max(if(favourable, so_far, 0))::INT AS longest_run
FROM counted GROUP BY ALL
