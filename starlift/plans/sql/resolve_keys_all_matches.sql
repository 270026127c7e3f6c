WITH $named_rows
SELECT source_file, titulo, nombre_teatro, ciudad, numero_sala, boletos_vendidos,
    film_id AS id_pelicula, theater_id AS id_teatro, room_id AS id_sala, id_fecha,
    room_type_id AS id_tipo_sala
FROM named_rows
LEFT JOIN dim_film ON title = titulo
LEFT JOIN dim_theater ON theater = nombre_teatro AND city = ciudad
LEFT JOIN dim_room ON room_title = titulo AND room_number = numero_sala
LEFT JOIN dim_room_type ON room_type = tipo
