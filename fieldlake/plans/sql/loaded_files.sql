-- The files that load, found by going through them one by one.
-- uses: check_sensor_files, check_reading_ids
WITH RECURSIVE claims AS (
    SELECT file_id, ids.reading_id, already_stored, count(*) AS copies
    FROM scan_sensor_csv cells
    JOIN check_reading_ids ids ON lower(cells.reading_id) = ids.reading_id
    GROUP BY ALL
), sound AS (
    SELECT file_id, landed_at FROM sensor_csv_files
    WHERE file_id NOT IN (SELECT file_id FROM check_sensor_files)
      AND file_id NOT IN (SELECT file_id FROM claims WHERE already_stored OR copies > 1)
), queue AS MATERIALIZED (
    SELECT file_id, row_number() OVER (ORDER BY landed_at, file_id) AS turn, list(reading_id) AS ids
    FROM sound JOIN claims USING (file_id) GROUP BY file_id, landed_at
), walk(turn, file_id, refused, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT queue.turn, queue.file_id, list_has_any(taken, ids),
           if(list_has_any(taken, ids), taken, taken || ids)
    FROM walk JOIN queue ON queue.turn = walk.turn + 1
)
SELECT file_id FROM sound WHERE file_id NOT IN (SELECT file_id FROM walk WHERE refused)
