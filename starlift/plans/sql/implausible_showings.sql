SELECT sale_id, title, theater_id, show_date, tickets, capacity,
    greatest(tickets - capacity, 0) AS excess_tickets,
    greatest(release_date - show_date, 0)::INT AS days_early
FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_room USING (room_id) JOIN dim_date USING (date_id)
WHERE tickets > capacity OR show_date < release_date
