WITH $keyed_rows
SELECT source_file, id_fact, id_pelicula, id_teatro, id_sala, id_fecha, id_tipo_sala,
    boletos_vendidos, price_number AS precio_boleto, fecha_carga, dataset AS etl_archivo_fuente
FROM keyed_rows
WHERE is_new
