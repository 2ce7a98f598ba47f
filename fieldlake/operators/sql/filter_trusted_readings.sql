-- uses: upsert_trusted
SELECT 'by_field' AS lookup, * EXCLUDE (trusted_id, processing_timestamp) FROM upsert_trusted
WHERE field_id IN ('FIELD_0000001', 'FIELD_0000004')
  AND event_timestamp >= '2024-07-06 06:00:00' AND event_timestamp < '2024-07-07 18:00:00'
UNION ALL
SELECT 'by_status', * EXCLUDE (trusted_id, processing_timestamp) FROM upsert_trusted
WHERE soil_moisture_status = 'critical_high'
