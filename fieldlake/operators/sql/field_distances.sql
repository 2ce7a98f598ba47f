-- The great-circle distance between registered fields that are at most 15 km apart.
SELECT a.field_id, b.field_id AS other_id,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
FROM field_registry a
JOIN field_registry b ON b.latitude BETWEEN a.latitude - 0.2 AND a.latitude + 0.2
WHERE km <= 15
