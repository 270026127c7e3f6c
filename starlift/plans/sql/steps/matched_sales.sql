-- The checked rows with the lowest ids of the stored members and facts that they equal.
$checked_sales,
stored_films AS (
    SELECT lower(strip_accents(title)) AS title_key, lower(strip_accents(genre)) AS genre_key,
        lower(strip_accents(rating)) AS rating_key, runtime, release_date, min(film_id) AS film_id
    FROM dim_film GROUP BY ALL
),
stored_theaters AS (
    SELECT lower(strip_accents(theater)) AS theater_key, lower(strip_accents(city)) AS city_key,
        min(theater_id) AS theater_id
    FROM dim_theater GROUP BY ALL
),
stored_rooms AS (
    SELECT lower(strip_accents(room_title)) AS room_title_key, room_number, capacity,
        min(room_id) AS room_id
    FROM dim_room GROUP BY ALL
),
stored_dates AS (SELECT show_date, min(date_id) AS date_id FROM dim_date GROUP BY ALL),
stored_types AS (
    SELECT upper(strip_accents(room_type)) AS room_type, min(room_type_id) AS room_type_id
    FROM dim_room_type GROUP BY ALL
),
stored_facts AS (
    SELECT film_id, theater_id, room_id, date_id, room_type_id, tickets, price,
        min(sale_id) AS stored_sale_id
    FROM fact_sales GROUP BY ALL
),
matched_sales AS MATERIALIZED (
    SELECT *
    FROM checked_sales
    LEFT JOIN stored_films USING (title_key, genre_key, rating_key, runtime, release_date)
    LEFT JOIN stored_theaters USING (theater_key, city_key)
    LEFT JOIN stored_rooms USING (room_title_key, room_number, capacity)
    LEFT JOIN stored_dates USING (show_date)
    LEFT JOIN stored_types USING (room_type)
    LEFT JOIN stored_facts USING (film_id, theater_id, room_id, date_id, room_type_id, tickets, price)
),
new_facts AS (SELECT * FROM matched_sales WHERE reason IS NULL AND stored_sale_id IS NULL)
