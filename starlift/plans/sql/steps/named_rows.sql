-- The name-keyed feed, cleaned and typed.
raw_cells AS (
    SELECT DISTINCT unnest([titulo, nombre_teatro, ciudad, tipo, fecha, precio_boleto]) AS raw_text
    FROM named_sales
),
$read_cells,
named_rows AS (
    SELECT source_file, title.clean_text AS titulo, theater.clean_text AS nombre_teatro,
        city.clean_text AS ciudad, numero_sala,
        CASE WHEN upper(kind.clean_text) IN ('2D', '3D', 'VIP', 'XD') THEN upper(kind.clean_text) END AS tipo,
        showing.moment AS fecha, boletos_vendidos, price.number AS precio_boleto,
        strftime(showing.moment, '%Y%m%d')::BIGINT AS id_fecha,
        regexp_replace(parse_filename(source_file, 'forward_slash'), '\.[^.]*$', '') AS dataset
    FROM named_sales AS sale
    LEFT JOIN cells AS title ON title.raw_text = sale.titulo
    LEFT JOIN cells AS theater ON theater.raw_text = sale.nombre_teatro
    LEFT JOIN cells AS city ON city.raw_text = sale.ciudad
    LEFT JOIN cells AS kind ON kind.raw_text = sale.tipo
    LEFT JOIN cells AS showing ON showing.raw_text = sale.fecha
    LEFT JOIN cells AS price ON price.raw_text = sale.precio_boleto
)
