-- uses: csv_files
WITH records AS (
    SELECT file_id, header, unnest(records) AS cells, generate_subscripts(records, 1) AS record_no
    FROM csv_files WHERE readable
), named AS (
    SELECT file_id, record_no, map(header, [
        CASE WHEN cells[i] = '' THEN NULL
             WHEN cells[i] IN ('NA', 'NaN', 'null')
                  AND header[i] IN ('value', 'event_timestamp', 'ingestion_timestamp') THEN NULL
             ELSE cells[i] END
        FOR i IN generate_series(1, len(header))]) AS cell
    FROM records
)
SELECT file_id, record_no::BIGINT AS record_no, cell['reading_id'] AS reading_id,
       cell['field_id'] AS field_id, cell['source_type'] AS source_type,
       cell['source_name'] AS source_name, cell['measurement_type'] AS measurement_type,
       cell['value'] AS value, cell['unit'] AS unit, cell['event_timestamp'] AS event_timestamp,
       cell['ingestion_timestamp'] AS ingestion_timestamp, cell['raw_payload'] AS raw_payload
FROM named
