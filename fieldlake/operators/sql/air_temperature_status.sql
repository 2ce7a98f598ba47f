-- uses: field_conditions
SELECT field_id, event_timestamp, air_temperature_c, air_temperature_status FROM field_conditions
