WITH in_range AS (
    FROM raw_sensor_readings WHERE event_timestamp::DATE BETWEEN '2024-07-03' AND '2024-07-06'
)
FROM (WITH raw_sensor_readings AS (FROM in_range) FROM ${upsert_trusted})
