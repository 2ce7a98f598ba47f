-- uses: field_conditions, assign_surrogate_ids, series_points
WITH written AS (
    SELECT coalesce(kept.trusted_id, ids.trusted_id) AS trusted_id, field_id, event_timestamp,
           TRY_CAST(fresh.air_temperature_c AS DECIMAL(5, 2)) AS air_temperature_c,
           TRY_CAST(fresh.air_humidity_pct AS DECIMAL(5, 2)) AS air_humidity_pct,
           TRY_CAST(fresh.soil_temperature_c AS DECIMAL(5, 2)) AS soil_temperature_c,
           TRY_CAST(fresh.soil_moisture_pct AS DECIMAL(5, 2)) AS soil_moisture_pct,
           TRY_CAST(fresh.precipitation_mm AS DECIMAL(6, 2)) AS precipitation_mm,
           TRY_CAST(fresh.solar_radiation_wm2 AS DECIMAL(6, 2)) AS solar_radiation_wm2,
           fresh.air_temperature_status, fresh.soil_moisture_status, fresh.precipitation_status,
           if(kept.trusted_id IS NULL, 'vegetative', kept.phenological_phase) AS phenological_phase,
           TIMESTAMP '2024-07-10' AS processing_timestamp, fresh.is_record_complete
    FROM field_conditions fresh
    JOIN assign_surrogate_ids ids USING (field_id, event_timestamp)
    LEFT JOIN trusted_sensor_readings kept USING (field_id, event_timestamp)
    WHERE NOT EXISTS (FROM series_points NATURAL JOIN metric_units WHERE abs(value) >= overflow_at)
)
SELECT * FROM written
UNION ALL
SELECT * FROM trusted_sensor_readings ANTI JOIN written USING (field_id, event_timestamp)
