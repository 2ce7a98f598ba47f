-- uses: daily_moisture, field_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.event_date, a.field_id, other_id
    FROM daily_moisture a
    JOIN field_distances USING (field_id)
    JOIN daily_moisture b ON b.field_id = other_id AND b.event_date = a.event_date
    WHERE km <= 10 AND a.moisture < 40 AND b.moisture < 40
), reachable(event_date, field_id, other_id) AS (
    FROM links
    UNION
    SELECT r.event_date, r.field_id, links.other_id
    FROM reachable r JOIN links ON links.event_date = r.event_date AND links.field_id = r.other_id
)
SELECT event_date, field_id, min(other_id) AS zone_id, count(*) AS zone_fields
FROM reachable GROUP BY ALL
