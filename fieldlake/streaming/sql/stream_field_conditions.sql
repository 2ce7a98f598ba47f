-- uses: field_conditions
SELECT * FROM field_conditions
