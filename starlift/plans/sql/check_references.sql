WITH members (column_name, missing_id) AS (
    SELECT 'id_pelicula', film_id FROM dim_film
    UNION ALL SELECT 'id_teatro', theater_id FROM dim_theater
    UNION ALL SELECT 'id_sala', room_id FROM dim_room
    UNION ALL SELECT 'id_fecha', date_id FROM dim_date
    UNION ALL SELECT 'id_tipo_sala', room_type_id FROM dim_room_type
),
ids AS (
    SELECT * FROM keyed_sales
    UNPIVOT (missing_id FOR column_name IN (id_pelicula, id_teatro, id_sala, id_fecha, id_tipo_sala))
)
SELECT column_name, missing_id, count(*) AS orphan_rows, min(source_file) AS first_file
FROM ids ANTI JOIN members USING (column_name, missing_id)
GROUP BY ALL
