-- uses: typed_cells
SELECT file_id, record_no,
       measured.cell AS event_timestamp_text, sent.cell AS ingestion_timestamp_text,
       measured.as_time AS event_timestamp, sent.as_time AS ingestion_timestamp
FROM typed_cells measured JOIN typed_cells sent USING (file_id, record_no)
WHERE measured.column_name = 'event_timestamp' AND sent.column_name = 'ingestion_timestamp'
