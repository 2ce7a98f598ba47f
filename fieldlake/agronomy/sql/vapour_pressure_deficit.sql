-- uses: pivot_readings
WITH deficits AS (
    SELECT *, 0.6108 * exp(17.27 * air_temperature_c / (air_temperature_c + 237.3))
              * (1 - air_humidity_pct / 100) AS deficit
    FROM pivot_readings
    WHERE air_temperature_c BETWEEN -50 AND 60 AND air_humidity_pct BETWEEN 0 AND 100
)
SELECT field_id, event_timestamp::DATE AS event_date, count(*) AS records,
       avg(deficit) AS mean_vpd_kpa, max(deficit) AS max_vpd_kpa
FROM deficits GROUP BY ALL
