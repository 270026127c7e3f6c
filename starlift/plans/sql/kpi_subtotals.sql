WITH $showings
SELECT grouping(show_year, city, genre, room_type)::INT AS grain, show_year, city, genre, room_type,
    count(*) AS showings, sum(tickets)::BIGINT AS tickets, sum(capacity)::BIGINT AS capacity,
    count(DISTINCT title) AS titles, sum(revenue)::DECIMAL(22, 2) AS revenue,
    coalesce(100 * sum(tickets) / nullif(sum(capacity), 0), 0) AS occupancy_pct,
    sum(revenue)::DOUBLE / count(*) AS revenue_per_showing
FROM showings
GROUP BY CUBE (show_year, city, genre, room_type)
HAVING count(*) > 0
