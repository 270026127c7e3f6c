WITH totals AS (
    SELECT genre, city, sum(tickets)::BIGINT AS tickets
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_theater USING (theater_id)
    GROUP BY ALL
)
SELECT genre, city, tickets,
    (dense_rank() OVER (PARTITION BY genre ORDER BY tickets DESC))::INT AS ticket_rank,
    (dense_rank() OVER (ORDER BY city_tickets DESC))::INT AS overall_rank
FROM (SELECT *, sum(tickets) OVER (PARTITION BY city) AS city_tickets FROM totals)
