-- uses: field_conditions
SELECT field_id, event_timestamp::DATE AS event_date, count(*) AS records,
       avg(is_record_complete::INT) AS complete_share,
       avg(if(air_temperature_c BETWEEN 20 AND 30, 1, 0)) AS ideal_air_share,
       avg(if(soil_moisture_pct BETWEEN 60 AND 80, 1, 0)) AS ideal_soil_share,
       min(air_temperature_c) AS min_air_temperature_c,
       avg(air_temperature_c) AS mean_air_temperature_c,
       max(air_temperature_c) AS max_air_temperature_c,
       avg(air_humidity_pct) AS mean_air_humidity_pct,
       avg(soil_temperature_c) AS mean_soil_temperature_c,
       min(soil_moisture_pct) AS min_soil_moisture_pct,
       avg(soil_moisture_pct) AS mean_soil_moisture_pct,
       max(soil_moisture_pct) AS max_soil_moisture_pct,
       avg(solar_radiation_wm2) AS mean_solar_radiation_wm2,
       (sum(precipitation_mm) FILTER (precipitation_mm >= 0))::DECIMAL(20, 2) AS rain_mm
FROM field_conditions GROUP BY ALL
