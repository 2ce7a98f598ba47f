SELECT * FROM forecast_responses
