-- uses: daily_moisture, field_distances
WITH offers AS (
    SELECT d.field_id, event_date, moisture, 1 / greatest(km, 0.01) ** 2 AS weight
    FROM field_distances d JOIN daily_moisture m ON m.field_id = other_id
    QUALIFY row_number() OVER (PARTITION BY d.field_id, event_date
                               ORDER BY round(km, 9), other_id) <= 3
)
SELECT field_id, event_date, count(*)::INT AS donors,
       sum(moisture * weight) / sum(weight) AS soil_moisture_pct
FROM offers ANTI JOIN daily_moisture USING (field_id, event_date)
GROUP BY ALL
