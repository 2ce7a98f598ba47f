-- uses: pivot_readings
WITH wet AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(
        lag(event_timestamp) OVER (PARTITION BY field_id ORDER BY event_timestamp)) AS pause
    FROM pivot_readings WHERE precipitation_mm > 0
), numbered AS (
    SELECT *, sum(if(pause <= 21600000000, 0, 1))
              OVER (PARTITION BY field_id ORDER BY event_timestamp) AS shower
    FROM wet
)
SELECT field_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS wet_records, sum(precipitation_mm)::DECIMAL(20, 2) AS total_mm,
       max(precipitation_mm) AS peak_mm,
       first(pause ORDER BY event_timestamp) // 60000000 AS dry_minutes_before
FROM numbered GROUP BY field_id, shower
