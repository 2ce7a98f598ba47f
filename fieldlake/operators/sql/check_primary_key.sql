-- uses: check_reading_ids
SELECT reading_id, if(already_stored, 'already_stored', 'repeated') AS rule FROM check_reading_ids
