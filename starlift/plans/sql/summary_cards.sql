WITH showings AS (
    SELECT tickets, revenue, capacity, title, city
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_theater USING (theater_id)
    JOIN dim_room USING (room_id)
)
SELECT count(*) AS showings, sum(tickets)::BIGINT AS tickets, sum(revenue)::DECIMAL(22, 2) AS revenue,
    avg(coalesce(100 * tickets::DOUBLE / nullif(capacity, 0), 0)) AS mean_occupancy_pct,
    (SELECT title FROM showings GROUP BY title ORDER BY sum(tickets) DESC, title LIMIT 1) AS top_film,
    (SELECT city FROM showings GROUP BY city ORDER BY sum(tickets) DESC, city LIMIT 1) AS top_city
FROM showings
