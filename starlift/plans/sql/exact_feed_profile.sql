WITH $wide_cells
SELECT dataset, column_name, count(clean_text) AS filled_cells,
    max(length(clean_text))::INT AS max_length, count(DISTINCT clean_text) AS distinct_values,
    count(DISTINCT folded) AS distinct_folded
FROM cells
GROUP BY ALL
