WITH $keyed_rows
SELECT source_file, count(*) AS rows_offered, count(*) FILTER (is_new) AS rows_staged,
    count(*) FILTER (NOT is_new) AS rows_skipped,
    count(DISTINCT (id_pelicula, id_teatro, id_sala, id_fecha, id_tipo_sala)) FILTER (is_new) AS new_keys
FROM keyed_rows
GROUP BY source_file
