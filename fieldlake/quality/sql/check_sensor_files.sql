-- uses: csv_files, typed_cells
SELECT file_id, record_no, column_name,
       CASE WHEN cell IS NULL THEN if(column_name IN ('reading_id', 'field_id', 'source_type',
                    'measurement_type', 'event_timestamp'), 'not_null', NULL)
            WHEN column_name = 'reading_id'
                THEN if(lower(cell) ~ '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', NULL, 'bad_uuid')
            WHEN column_name = 'value'
                THEN if(as_number IS NULL, if(is_number, 'overflow', 'bad_number'), NULL)
            WHEN column_name LIKE '%timestamp' THEN if(as_time IS NULL, 'bad_timestamp', NULL)
            WHEN column_name = 'raw_payload' THEN if(json_valid(cell), NULL, 'bad_json')
            WHEN length(cell) > if(column_name IN ('source_type', 'unit'), 20, 50) THEN 'too_long'
       END AS rule,
       cell
FROM typed_cells WHERE rule IS NOT NULL
UNION ALL
SELECT file_id, 0, '*', 'unreadable', NULL FROM csv_files WHERE NOT readable
