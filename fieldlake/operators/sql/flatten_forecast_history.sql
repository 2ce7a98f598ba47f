-- uses: forecast_elements, check_forecast_responses
SELECT response_id, position, location_name, fetched_at,
       make_timestamp(TRY_CAST(element ->> '$.dt' AS DECIMAL(12, 0))::BIGINT * 1000000)
           AS forecast_timestamp,
       TRY_CAST(element ->> '$.main.temp' AS DECIMAL(5, 2)) AS temperature_c,
       TRY_CAST(element ->> '$.main.humidity' AS DECIMAL(5, 2)) AS humidity_pct,
       TRY_CAST(if(json_exists(element, '$.rain.3h'), element ->> '$.rain.3h', '0')
                AS DECIMAL(6, 2)) AS rain_mm_3h,
       element ->> '$.weather[0].main' AS weather_condition,
       regexp_replace(json_normalize(element), '(\d)\.0([,}\]])', '\1\2', 'g') AS raw_payload
FROM forecast_elements ANTI JOIN check_forecast_responses USING (response_id)
