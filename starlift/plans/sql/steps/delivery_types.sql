-- The type of each column of each delivery.
$wide_cells,
cell_counts AS (
    SELECT source_file, dataset, column_name, count(*) AS row_count, count(clean_text) AS filled,
        count(number) AS numbers, count(whole) AS wholes, count(moment) AS dates,
        count(*) FILTER (lower(clean_text) IN ('true', 'false')) AS flags
    FROM cells GROUP BY ALL
),
delivery_types AS (
    SELECT *, CASE
        WHEN flags = row_count THEN 'flag'
        WHEN 10 * numbers >= 7 * row_count AND wholes = numbers THEN 'integer'
        WHEN 10 * numbers >= 7 * row_count THEN 'double'
        WHEN 10 * dates >= 7 * row_count
            AND regexp_matches(column_name, 'fec|date|dt|time|dia|mes|ano') THEN 'timestamp'
        ELSE 'string' END AS inferred_type
    FROM cell_counts
)
