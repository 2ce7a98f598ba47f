-- uses: upsert_forecast
SELECT * FROM upsert_forecast
