-- uses: field_conditions
WITH air AS (
    SELECT DISTINCT ON (field_id) * FROM field_conditions
    WHERE air_temperature_c IS NOT NULL ORDER BY event_timestamp DESC
), soil AS (
    SELECT DISTINCT ON (field_id) * FROM field_conditions
    WHERE soil_moisture_pct IS NOT NULL ORDER BY event_timestamp DESC
)
SELECT field_id, last_event, air.air_temperature_c, air.event_timestamp AS air_temperature_at,
       coalesce(air.air_temperature_status, 'unknown') AS air_temperature_status,
       soil.soil_moisture_pct, soil.event_timestamp AS soil_moisture_at,
       coalesce(soil.soil_moisture_status, 'unknown') AS soil_moisture_status,
       last_event + INTERVAL 3 HOUR < max(last_event) OVER () AS stale
FROM (SELECT field_id, max(event_timestamp) AS last_event FROM field_conditions GROUP BY ALL)
LEFT JOIN air USING (field_id)
LEFT JOIN soil USING (field_id)
