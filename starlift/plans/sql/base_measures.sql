SELECT theater_id, date_trunc('month', show_date)::DATE AS month_start, count(*) AS showings,
    sum(tickets)::BIGINT AS tickets, sum(capacity)::BIGINT AS capacity,
    sum(revenue)::DECIMAL(22, 2) AS revenue
FROM fact_sales JOIN dim_room USING (room_id) JOIN dim_date USING (date_id)
GROUP BY ALL
