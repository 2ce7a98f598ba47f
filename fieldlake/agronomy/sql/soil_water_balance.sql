-- uses: pivot_readings
WITH RECURSIVE days AS MATERIALIZED (
    SELECT field_id, event_timestamp::DATE AS event_date,
           sum(greatest(precipitation_mm, 0))::DECIMAL(20, 2) AS rain_mm,
           greatest(0, 0.0135
               * (avg(air_temperature_c) FILTER (air_temperature_c BETWEEN -50 AND 60) + 17.8)
               * avg(solar_radiation_wm2) FILTER (solar_radiation_wm2 >= 0) * 0.0864 / 2.45)
               AS demand_mm,
           row_number() OVER (PARTITION BY field_id ORDER BY event_date) AS turn
    FROM pivot_readings GROUP BY 1, 2
), walk(field_id, turn, storage_mm, water) AS (
    SELECT DISTINCT field_id, 0::BIGINT, 100::DOUBLE, 100::DOUBLE FROM days
    UNION ALL
    SELECT field_id, turn, least(greatest(water, 0), 100), water FROM (
        SELECT days.field_id, days.turn,
               storage_mm + rain_mm - demand_mm * storage_mm / 100 AS water
        FROM walk JOIN days ON days.field_id = walk.field_id AND days.turn = walk.turn + 1)
)
SELECT field_id, event_date, rain_mm, demand_mm, storage_mm, greatest(water - 100, 0) AS drainage_mm
FROM days JOIN walk USING (field_id, turn)
