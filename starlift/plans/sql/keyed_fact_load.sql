WITH $keyed_rows,
sales AS (
    SELECT source_file, id_pelicula AS film_id, id_teatro AS theater_id, id_sala AS room_id,
        id_fecha AS date_id, id_tipo_sala AS room_type_id,
        try_cast(boletos_vendidos AS INT) AS tickets, try_cast(price_money AS DECIMAL(10, 2)) AS price,
        try_cast(tickets * price::DECIMAL(28, 2) AS DECIMAL(12, 2)) AS revenue
    FROM keyed_rows
)
SELECT *
FROM sales
SEMI JOIN dim_film USING (film_id)
SEMI JOIN dim_theater USING (theater_id)
SEMI JOIN dim_room USING (room_id)
SEMI JOIN dim_date USING (date_id)
SEMI JOIN dim_room_type USING (room_type_id)
ANTI JOIN fact_sales USING (film_id, theater_id, room_id, date_id, room_type_id, tickets, price)
WHERE tickets > 0 AND price > 0 AND revenue IS NOT NULL
