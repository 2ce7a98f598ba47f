-- uses: sensor_forecast_comparison
WITH pairs AS (
    SELECT field_id, temperature_c::DOUBLE AS x, measured_temperature_c AS y,
           window_start < '2024-07-07' AS trains
    FROM sensor_forecast_comparison WHERE x IS NOT NULL AND y BETWEEN -50 AND 60
), lines AS (
    SELECT field_id, count(*) AS train_rows, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM pairs WHERE trains GROUP BY ALL HAVING train_rows >= 8 AND count(DISTINCT x) > 1
)
SELECT field_id, train_rows, count(x) AS test_rows, slope, intercept,
       avg(abs(x - y)) AS mae_before_c, avg(abs(intercept + slope * x - y)) AS mae_after_c
FROM lines LEFT JOIN (FROM pairs WHERE NOT trains) USING (field_id)
GROUP BY ALL
