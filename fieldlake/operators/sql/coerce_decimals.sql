-- uses: typed_cells
SELECT file_id, record_no, cell AS value_text, as_number AS value
FROM typed_cells WHERE column_name = 'value'
