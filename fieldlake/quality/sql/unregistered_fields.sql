SELECT field_id, count(*) AS readings, min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event,
       (SELECT if(count(*) = 1, min(known.field_id), NULL) FROM field_registry known
        WHERE lower(trim(known.field_id, ' ')) = lower(trim(r.field_id, ' '))) AS probable_field_id
FROM raw_sensor_readings r ANTI JOIN field_registry USING (field_id)
GROUP BY field_id
