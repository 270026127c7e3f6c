-- The facts that have all five members.
showings AS (
    SELECT sale_id, tickets, price, revenue, title, genre, theater, city, zone_name, capacity,
        room_type, show_date, weekday_name, year(show_date)::INT AS show_year
    FROM fact_sales
    JOIN dim_film USING (film_id)
    JOIN dim_theater USING (theater_id)
    JOIN dim_room USING (room_id)
    JOIN dim_date USING (date_id)
    JOIN dim_room_type USING (room_type_id)
)
