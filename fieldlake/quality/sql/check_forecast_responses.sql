-- uses: forecast_elements
WITH bodies AS (
    SELECT *, if(json_valid(body), body, NULL) AS document FROM forecast_responses
), typed AS (
    SELECT response_id, element,
           [if(t IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'NUMBER', t) FOR t IN json_type(element, [
               '$.dt', '$.main.temp', '$.main.humidity', '$.weather[0].main', '$.rain',
               '$.rain.3h'])] AS kinds,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(v AS DOUBLE), NULL)
            FOR v IN json_extract(element, ['$.dt', '$.main.temp', '$.main.humidity', '$.rain.3h'])]
               AS numbers,
           if(numbers[1] BETWEEN 0 AND 253402300799 AND numbers[1] = floor(numbers[1]),
              numbers[1], NULL) AS dt
    FROM forecast_elements
), broken AS (
    SELECT response_id, 'bad_location' AS rule FROM bodies
    WHERE coalesce(length(location_name), 0) NOT BETWEEN 1 AND 100
    UNION SELECT response_id, 'bad_body' FROM bodies
    WHERE json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(document, '$.list') <> 'ARRAY'
    UNION SELECT response_id, 'missing_key' FROM typed WHERE list_count(kinds[1:4]) < 4
    UNION SELECT response_id, 'bad_value' FROM typed
    WHERE (kinds[1] IS NOT NULL AND dt IS NULL) OR kinds[2] NOT IN ('NUMBER', 'NULL')
       OR kinds[3] NOT IN ('NUMBER', 'NULL') OR kinds[4] NOT IN ('VARCHAR', 'NULL')
       OR kinds[5] <> 'OBJECT' OR kinds[6] NOT IN ('NUMBER', 'NULL')
    UNION SELECT response_id, 'too_wide' FROM typed
    WHERE abs(numbers[2]) >= 999.995 OR abs(numbers[3]) >= 999.995 OR abs(numbers[4]) >= 9999.995
       OR (kinds[4] = 'VARCHAR' AND length(element ->> '$.weather[0].main') > 100)
    UNION SELECT response_id, 'repeated_dt' FROM typed GROUP BY response_id, dt HAVING count(dt) > 1
)
SELECT DISTINCT response_id, rule, location_name, fetched_at
FROM broken JOIN forecast_responses USING (response_id)
