-- uses: daily_moisture
SELECT event_date,
       CASE grouping(location_name, farm_id) WHEN 0 THEN 'farm' WHEN 1 THEN 'location'
            ELSE 'total' END AS level,
       location_name, farm_id, count(*) AS field_count, sum(d.area_ha) AS area_ha,
       sum(d.area_ha * moisture) / sum(d.area_ha) AS mean_soil_moisture_pct,
       sum(if(moisture < 40, d.area_ha, 0)) AS dry_area_ha
FROM daily_moisture d WHERE d.area_ha > 0
GROUP BY event_date, ROLLUP (location_name, farm_id)
