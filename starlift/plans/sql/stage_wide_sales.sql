WITH $wide_cells
SELECT source_file, line_no,
    max(whole) FILTER (column_name = 'id_fact') AS id_fact,
    max(clean_text) FILTER (column_name = 'titulo_pelicula') AS titulo_pelicula,
    max(clean_text) FILTER (column_name = 'genero') AS genero,
    max(clean_text) FILTER (column_name = 'clasificacion') AS clasificacion,
    max(whole) FILTER (column_name = 'duracion_minutos') AS duracion_minutos,
    max(moment) FILTER (column_name = 'fecha_estreno_pelicula')::DATE AS fecha_estreno_pelicula,
    max(clean_text) FILTER (column_name = 'nombre_teatro') AS nombre_teatro,
    max(clean_text) FILTER (column_name = 'ciudad') AS ciudad,
    max(clean_text) FILTER (column_name = 'zona') AS zona,
    max(whole) FILTER (column_name = 'numero_sala') AS numero_sala,
    max(whole) FILTER (column_name = 'capacidad_sala') AS capacidad_sala,
    max(clean_text) FILTER (column_name = 'tipo_sala') AS tipo_sala,
    max(moment) FILTER (column_name = 'fecha_funcion')::DATE AS fecha_funcion,
    max(whole) FILTER (column_name = 'ano') AS ano,
    max(clean_text) FILTER (column_name = 'mes') AS mes,
    max(clean_text) FILTER (column_name = 'dia_semana') AS dia_semana,
    max(clean_text) FILTER (column_name = 'es_fin_semana') AS es_fin_semana,
    max(clean_text) FILTER (column_name = 'trimestre') AS trimestre,
    max(whole) FILTER (column_name = 'boletos_vendidos') AS boletos_vendidos,
    max(number) FILTER (column_name = 'precio_boleto_cop') AS precio_boleto_cop,
    max(number) FILTER (column_name = 'ingreso_total_cop') AS ingreso_total_cop,
    dataset AS etl_archivo_fuente
FROM cells
GROUP BY ALL
