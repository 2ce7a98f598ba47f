-- Records with their field's location, their UTC time and its three-hour window.
-- uses: pivot_readings
SELECT pivot_readings.*, location_name, event_timestamp - to_minutes(utc_offset_minutes) AS utc,
       time_bucket(INTERVAL 3 HOUR, utc) AS window_start
FROM pivot_readings LEFT JOIN field_registry USING (field_id)
