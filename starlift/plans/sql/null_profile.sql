WITH $delivery_types,
converted AS (
    SELECT *, CASE inferred_type WHEN 'integer' THEN wholes WHEN 'double' THEN numbers
        WHEN 'timestamp' THEN dates ELSE filled END AS kept
    FROM delivery_types
)
SELECT source_file, column_name, row_count - kept AS null_count, filled - kept AS coerced_count,
    100 * (row_count - kept) / row_count AS null_pct
FROM converted
WHERE kept < row_count
