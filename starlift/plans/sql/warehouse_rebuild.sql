WITH $valid_sales
SELECT year(show_date)::INT AS show_year,
    list_position(['2D', '3D', 'VIP', 'XD'], room_type)::BIGINT AS room_type_id, room_type,
    count(*) AS showings, sum(tickets)::BIGINT AS tickets, sum(revenue)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT (title_key, genre_key, rating_key, runtime, release_date)) AS films,
    count(DISTINCT (theater_key, city_key)) AS theaters,
    count(DISTINCT (room_title_key, room_number, capacity)) AS rooms,
    count(DISTINCT show_date) AS dates
FROM valid_sales
SEMI JOIN (SELECT * FROM valid_sales WHERE offers_theater) AS offered USING (theater_key, city_key)
WHERE offers_film AND offers_room AND room_type IS NOT NULL AND show_date IS NOT NULL
    AND revenue IS NOT NULL
GROUP BY ALL
