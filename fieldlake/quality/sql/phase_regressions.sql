WITH visits AS (
    SELECT DISTINCT ON (field_id, observed_at) field_id, observation_id, observed_at,
           lower(trim(o.phenological_phase, ' ')) AS phase,
           list_position(['emergence', 'vegetative', 'flowering', 'pod_set', 'pod_fill'], phase)
               AS stage
    FROM phase_observations o WHERE phase <> ''
    ORDER BY recorded_at DESC, observation_id DESC
)
SELECT field_id, observation_id, observed_at, phase AS phenological_phase,
       lag(observed_at) OVER in_order AS previous_observed_at,
       lag(phase) OVER in_order AS previous_phase
FROM visits
WINDOW in_order AS (PARTITION BY field_id ORDER BY observed_at)
QUALIFY stage < lag(stage) OVER in_order
