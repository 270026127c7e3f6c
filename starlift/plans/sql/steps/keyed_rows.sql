-- The id-keyed feed with its price read, and whether its delivery is the first to bring its ids.
raw_cells AS (SELECT DISTINCT precio_boleto AS raw_text FROM keyed_sales),
$read_cells,
priced_rows AS (
    SELECT keyed_sales.*, number AS price_number, money AS price_money,
        regexp_replace(parse_filename(source_file, 'forward_slash'), '\.[^.]*$', '') AS dataset
    FROM keyed_sales LEFT JOIN cells ON raw_text = precio_boleto
),
keyed_rows AS (
    SELECT *, source_file = min(source_file) OVER (
        PARTITION BY dataset, id_pelicula, id_teatro, id_sala, id_fecha, id_tipo_sala) AS is_new
    FROM priced_rows
)
