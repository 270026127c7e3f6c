-- One row per row of the main feed, with null for every value that is not valid.
$wide_cells,
valid_values AS (
    SELECT source_file, line_no, received_at, dataset,
        count(clean_text) = 0 AS blank,
        max(whole) FILTER (column_name = 'id_fact') AS id_fact,
        max(clean_text) FILTER (column_name = 'titulo_pelicula' AND length(clean_text) <= 200) AS title,
        max(clean_text) FILTER (column_name = 'genero' AND length(clean_text) <= 60) AS genre,
        max(clean_text) FILTER (column_name = 'clasificacion' AND length(clean_text) <= 10) AS rating,
        max(whole) FILTER (column_name = 'duracion_minutos' AND whole BETWEEN 1 AND 600)::INT AS runtime,
        max(moment) FILTER (column_name = 'fecha_estreno_pelicula')::DATE AS release_date,
        max(clean_text) FILTER (column_name = 'nombre_teatro' AND length(clean_text) <= 200) AS theater,
        max(clean_text) FILTER (column_name = 'ciudad' AND length(clean_text) <= 100) AS city,
        max(clean_text) FILTER (column_name = 'zona' AND length(clean_text) <= 100) AS zone_name,
        max(clean_text) FILTER (column_name = 'titulo_pelicula' AND length(clean_text) <= 100) AS room_title,
        max(whole) FILTER (column_name = 'numero_sala' AND whole BETWEEN 1 AND 2147483647)::INT AS room_number,
        max(whole) FILTER (column_name = 'capacidad_sala' AND whole BETWEEN 1 AND 1000)::INT AS capacity,
        max(upper(clean_text)) FILTER (
            column_name = 'tipo_sala' AND upper(clean_text) IN ('2D', '3D', 'VIP', 'XD')) AS room_type,
        max(moment) FILTER (column_name = 'fecha_funcion')::DATE AS show_date,
        max(clean_text) FILTER (column_name = 'dia_semana' AND length(clean_text) <= 20) AS weekday_name,
        max(whole) FILTER (column_name = 'boletos_vendidos' AND whole BETWEEN 1 AND 2147483647)::INT AS tickets,
        max(money) FILTER (
            column_name = 'precio_boleto_cop' AND money > 0 AND money < 100000000)::DECIMAL(10, 2) AS price,
        max(money) FILTER (column_name = 'ingreso_total_cop' AND abs(money) < 10000000000) AS supplied
    FROM cells
    GROUP BY ALL
),
valid_sales AS MATERIALIZED (
    SELECT *,
        try_cast(tickets * price::DECIMAL(28, 2) AS DECIMAL(12, 2)) AS revenue,
        lower(strip_accents(title)) AS title_key,
        lower(strip_accents(genre)) AS genre_key,
        lower(strip_accents(rating)) AS rating_key,
        lower(strip_accents(theater)) AS theater_key,
        lower(strip_accents(city)) AS city_key,
        lower(strip_accents(room_title)) AS room_title_key,
        (title || genre || rating || runtime || release_date) IS NOT NULL AS offers_film,
        (theater || city || zone_name) IS NOT NULL AS offers_theater,
        (room_title || room_number || capacity) IS NOT NULL AS offers_room
    FROM valid_values
)
