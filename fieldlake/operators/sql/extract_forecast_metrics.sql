-- uses: flatten_forecast_history
SELECT response_id, position, temperature_c, humidity_pct FROM flatten_forecast_history
