-- uses: metric_units
SELECT export_id, field_id, event_timestamp, measurement_type, value, standard_unit AS unit
FROM (UNPIVOT logger_exports ON COLUMNS(* EXCLUDE (export_id, field_id, event_timestamp))
      INTO NAME cell VALUE value)
JOIN metric_units ON measurement_type = regexp_replace(cell, '_[^_]+$', '')
