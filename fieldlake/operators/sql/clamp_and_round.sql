WITH bounded AS (
    SELECT * REPLACE (
               if(air_humidity_pct < 0, 0, if(air_humidity_pct > 100, 100, air_humidity_pct))
                   AS air_humidity_pct,
               if(soil_moisture_pct < 0, 0, if(soil_moisture_pct > 100, 100, soil_moisture_pct))
                   AS soil_moisture_pct,
               if(solar_radiation_wm2 < 0, 0, solar_radiation_wm2) AS solar_radiation_wm2),
           if(air_humidity_pct NOT BETWEEN 0 AND 100, 1, 0)
           + if(soil_moisture_pct NOT BETWEEN 0 AND 100, 1, 0)
           + if(solar_radiation_wm2 < 0, 1, 0) AS clamped_cells
    FROM logger_exports
)
SELECT export_id, field_id, event_timestamp,
       round(COLUMNS('_(c|pct|mm|wm2)$'), 2)::DECIMAL(10, 2), clamped_cells
FROM bounded
