WITH $checked_sales
SELECT source_file, line_no, reason FROM checked_sales WHERE reason IS NOT NULL
