SELECT *
FROM keyed_sales
WHERE coalesce(id_fact, id_pelicula, id_teatro, id_sala, id_fecha, id_tipo_sala, boletos_vendidos) IS NOT NULL
    OR precio_boleto IS NOT NULL OR ingreso_total IS NOT NULL OR fecha_carga IS NOT NULL
