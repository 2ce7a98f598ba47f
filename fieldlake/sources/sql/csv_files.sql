-- Each landed file as a header and rows of cells, and whether it is readable.
WITH texts AS (
    SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') AS body,
           '(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)' AS cell
    FROM sensor_csv_files
), matched AS (
    SELECT *, regexp_extract_all(body, cell || '(?:,' || cell || ')*(?:\r?\n|\z)') AS pieces
    FROM texts
), split AS (
    SELECT file_id, array_to_string(pieces, '') = body AS well_quoted,
           [[CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END
             FOR c IN regexp_extract_all(line || ',', '(' || cell || '),', 1)]
            FOR line IN [regexp_replace(p, '\r?\n\z', '') FOR p IN pieces] IF line <> ''] AS lines
    FROM matched
)
SELECT file_id, lines[1] AS header, lines[2:] AS records,
       coalesce(
           well_quoted
           AND list_unique(header) = len(header)
           AND list_has_all(['reading_id', 'field_id', 'source_type', 'source_name',
                             'measurement_type', 'value', 'unit', 'event_timestamp',
                             'ingestion_timestamp', 'raw_payload'], header)
           AND list_has_all(header, ['event_timestamp', 'ingestion_timestamp'])
           AND list_max([len(cells) FOR cells IN lines]) = len(header), false) AS readable
FROM split
