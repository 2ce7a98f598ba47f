-- uses: field_conditions
SELECT field_id, event_timestamp, precipitation_mm, precipitation_status FROM field_conditions
