-- uses: upsert_trusted
SELECT field_id, event_timestamp, processing_timestamp FROM upsert_trusted
