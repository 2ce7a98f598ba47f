-- uses: upsert_trusted
WITH raw_side AS (
    SELECT field_id, count(*) AS readings FROM raw_sensor_readings GROUP BY ALL
), trusted_side AS (
    SELECT field_id, count(*) AS records, count(*) FILTER (is_record_complete) AS complete
    FROM upsert_trusted GROUP BY ALL
)
SELECT field_id, coalesce(readings, 0) AS raw_rows, coalesce(records, 0) AS trusted_rows,
       coalesce(complete, 0) AS complete_rows,
       raw_rows = 6 * trusted_rows AND complete_rows = trusted_rows AS balanced
FROM raw_side FULL JOIN trusted_side USING (field_id)
