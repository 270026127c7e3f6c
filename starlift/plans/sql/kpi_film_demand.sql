SELECT title, sum(tickets)::BIGINT AS tickets, sum(capacity)::BIGINT AS capacity,
    0.7 * sum(capacity)::DOUBLE AS target_tickets,
    coalesce(100 * sum(tickets) / nullif(sum(capacity), 0), 0) AS occupancy_pct,
    occupancy_pct >= 70 AS high_demand
FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_room USING (room_id)
GROUP BY title
