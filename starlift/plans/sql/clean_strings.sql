WITH $wide_cells
SELECT source_file, line_no, column_name, raw_text, clean_text
FROM cells
WHERE raw_text IS DISTINCT FROM clean_text
