-- uses: upsert_trusted
SELECT field_id, event_timestamp, phenological_phase FROM upsert_trusted
