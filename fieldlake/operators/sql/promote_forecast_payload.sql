WITH lifted AS (
    SELECT *,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(v AS DOUBLE), NULL)
            FOR v IN json_extract(raw_payload, [
                '$.main.pressure', '$.wind.speed', '$.wind.gust', '$.clouds.all', '$.pop'])]
               AS numbers,
           [json_extract_string(v, '$') FOR v IN json_extract(raw_payload, '$.weather[*].main')
            IF json_type(v) = 'VARCHAR'] AS words
    FROM raw_weather_forecast
)
SELECT forecast_id, location_name, forecast_timestamp, numbers[1] AS pressure_hpa,
       numbers[2] AS wind_speed, numbers[3] AS wind_gust, numbers[4] AS cloud_pct,
       numbers[5] AS rain_chance,
       if(len(words) > 0, array_to_string(words, ','), NULL) AS conditions
FROM lifted
