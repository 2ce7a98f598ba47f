-- uses: upsert_trusted
SELECT * FROM upsert_trusted
