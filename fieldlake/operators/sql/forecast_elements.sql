-- One row per distinct response and element of its list.
WITH lists AS (
    SELECT DISTINCT response_id, location_name, fetched_at,
           json_extract(if(json_valid(body), body, NULL), '$.list[*]') AS elements
    FROM forecast_responses
)
SELECT * EXCLUDE (elements), (generate_subscripts(elements, 1) - 1)::INT AS position,
       unnest(elements) AS element
FROM lists
