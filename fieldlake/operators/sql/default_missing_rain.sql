-- uses: flatten_forecast_history
SELECT response_id, position, rain_mm_3h FROM flatten_forecast_history
