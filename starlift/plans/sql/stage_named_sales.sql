WITH $named_rows,
resolved AS (
    SELECT *,
        (SELECT min(film_id) FROM dim_film WHERE title = titulo) AS id_pelicula,
        (SELECT min(theater_id) FROM dim_theater WHERE theater = nombre_teatro AND city = ciudad) AS id_teatro,
        (SELECT min(room_id) FROM dim_room WHERE room_title = titulo AND room_number = numero_sala) AS id_sala,
        (SELECT min(room_type_id) FROM dim_room_type WHERE room_type = tipo) AS id_tipo_sala
    FROM named_rows
)
SELECT * EXCLUDE (dataset), dataset AS etl_archivo_fuente
FROM resolved
QUALIFY source_file = min(source_file) OVER (
    PARTITION BY dataset, id_pelicula, id_teatro, id_sala, id_fecha, id_tipo_sala)
