-- uses: flatten_forecast_history
SELECT response_id, position, weather_condition FROM flatten_forecast_history
