-- One row per cell of the main feed.
raw_cells AS (
    SELECT *, regexp_replace(parse_filename(source_file, 'forward_slash'), '\.[^.]*$', '') AS dataset
    FROM wide_sales UNPIVOT INCLUDE NULLS (
        raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_file, line_no, received_at))))
),
$read_cells
