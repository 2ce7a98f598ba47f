-- uses: field_distances
WITH hourly AS (
    SELECT field_id,
           date_trunc('hour', event_timestamp - to_minutes(utc_offset_minutes)) AS hour_utc,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS median
    FROM raw_sensor_readings JOIN field_registry USING (field_id)
    WHERE measurement_type = 'air_temperature' AND value IS NOT NULL
      AND utc_offset_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT field_id, own.hour_utc, own.median AS own_value, count(*) AS neighbours,
       list(near.median ORDER BY near.median)[(count(*) + 1) // 2] AS neighbour_median,
       abs(own_value - neighbour_median) > 4 AS suspect
FROM hourly own
JOIN field_distances USING (field_id)
JOIN (SELECT * RENAME (field_id AS other_id) FROM hourly) near USING (other_id, hour_utc)
WHERE km <= 10 AND other_id <> field_id
GROUP BY 1, 2, 3 HAVING neighbours >= 2
