-- uses: field_conditions
SELECT field_id, event_timestamp, soil_moisture_pct, soil_moisture_status FROM field_conditions
