WITH $named_rows
SELECT source_file, nombre_teatro, numero_sala, boletos_vendidos,
    (SELECT min(theater_id) FROM dim_theater WHERE theater = nombre_teatro) AS id_teatro,
    (SELECT min(room_id) FROM dim_room WHERE room_number = numero_sala) AS id_sala
FROM named_rows
