SELECT DISTINCT ON (r.field_id, event_timestamp) r.field_id, event_timestamp,
       coalesce(lower(trim(phenological_phase, ' ')), 'vegetative') AS phenological_phase,
       observation_id
FROM (SELECT DISTINCT field_id, event_timestamp FROM raw_sensor_readings) r
LEFT JOIN (FROM phase_observations WHERE trim(phenological_phase, ' ') <> '') o
    ON o.field_id = r.field_id AND observed_at <= event_timestamp
ORDER BY observed_at DESC, recorded_at DESC, observation_id DESC
