-- uses: check_forecast_responses
SELECT * FROM check_forecast_responses WHERE rule IN ('bad_body', 'missing_key', 'bad_value')
