-- uses: flatten_forecast_history
SELECT response_id, position, location_name, fetched_at FROM flatten_forecast_history
