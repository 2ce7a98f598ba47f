-- uses: flatten_forecast_history
SELECT response_id, position, raw_payload FROM flatten_forecast_history
