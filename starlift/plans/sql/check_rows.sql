WITH $valid_sales,
rules (column_name, kind, highest) AS (
    VALUES ('titulo_pelicula', 'text', 100), ('genero', 'text', 60), ('clasificacion', 'text', 10),
        ('duracion_minutos', 'whole', 600), ('fecha_estreno_pelicula', 'date', NULL),
        ('nombre_teatro', 'text', 200), ('ciudad', 'text', 100), ('zona', 'text', 100),
        ('numero_sala', 'whole', 2147483647), ('capacidad_sala', 'whole', 1000),
        ('tipo_sala', 'room_type', NULL), ('fecha_funcion', 'date', NULL), ('dia_semana', 'text', 20),
        ('boletos_vendidos', 'whole', 2147483647), ('precio_boleto_cop', 'money', 99999999.99)
),
verdicts AS (
    SELECT source_file, line_no, column_name, CASE
        WHEN clean_text IS NULL THEN 'missing'
        WHEN kind = 'whole' AND whole IS NULL OR kind = 'money' AND number IS NULL
            OR kind = 'date' AND moment IS NULL THEN 'malformed'
        WHEN kind = 'text' AND length(clean_text) > highest
            OR kind = 'whole' AND whole NOT BETWEEN 1 AND highest
            OR kind = 'money' AND coalesce(money, 0) NOT BETWEEN 0.01 AND highest
            OR kind = 'room_type' AND upper(clean_text) NOT IN ('2D', '3D', 'VIP', 'XD') THEN 'limit'
        END AS rule_name
    FROM cells JOIN rules USING (column_name)
    UNION ALL
    SELECT source_file, line_no, 'revenue', 'limit'
    FROM valid_sales WHERE tickets IS NOT NULL AND price IS NOT NULL AND revenue IS NULL
)
SELECT source_file, column_name, rule_name, count(*) AS bad_rows, min(line_no) AS first_line
FROM verdicts
WHERE rule_name IS NOT NULL
GROUP BY ALL
