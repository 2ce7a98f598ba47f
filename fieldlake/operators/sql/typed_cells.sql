-- Every cell of the landed records, and the time or number that it spells, if any.
-- uses: scan_sensor_csv
SELECT *,
       if(regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
          AND cell >= '0001', TRY_CAST(cell AS TIMESTAMP), NULL) AS as_time,
       regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
       if(is_number, TRY_CAST(round(TRY_CAST(cell AS DECIMAL(38, 24)), 2) AS DECIMAL(10, 2)), NULL)
           AS as_number
FROM scan_sensor_csv
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id, record_no))))
