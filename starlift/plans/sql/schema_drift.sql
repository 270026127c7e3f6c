WITH $delivery_types
SELECT source_file, column_name, dataset, min(source_file) OVER history AS first_file,
    arg_min(inferred_type, source_file) OVER history AS staged_type, inferred_type AS delivered_type
FROM delivery_types
WINDOW history AS (PARTITION BY dataset, column_name)
QUALIFY staged_type <> delivered_type
