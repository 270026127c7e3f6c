WITH $wide_cells
SELECT column_name, folded AS value_key,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS filled_cells, count(*) AS approx_rows
FROM cells
WHERE column_name IN ('titulo_pelicula', 'nombre_teatro', 'ciudad') AND folded IS NOT NULL
GROUP BY column_name, folded
QUALIFY 100 * approx_rows >= filled_cells
