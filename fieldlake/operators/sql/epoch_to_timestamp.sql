-- uses: flatten_forecast_history
SELECT response_id, position, forecast_timestamp FROM flatten_forecast_history
