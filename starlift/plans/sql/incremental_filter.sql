WITH $named_rows
SELECT * EXCLUDE (dataset, id_fecha)
FROM named_rows
QUALIFY source_file = min(source_file) OVER (
    PARTITION BY dataset, titulo, nombre_teatro, numero_sala, fecha, tipo)
