-- uses: pivot_readings, assign_phenological_phase
SELECT field_id, phenological_phase, min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event, count(*) AS records,
       count(*) FILTER (air_temperature_c > 35) AS heat_records,
       count(*) FILTER (soil_moisture_pct < 40) AS drought_records,
       (sum(precipitation_mm) FILTER (precipitation_mm >= 0))::DECIMAL(20, 2) AS rain_mm
FROM pivot_readings JOIN assign_phenological_phase USING (field_id, event_timestamp)
GROUP BY ALL
