WITH totals AS (
    SELECT date_trunc('month', show_date)::DATE AS month_start, title, sum(tickets)::BIGINT AS tickets
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT *, (dense_rank() OVER (PARTITION BY month_start ORDER BY tickets DESC))::INT AS ticket_rank
FROM totals
QUALIFY ticket_rank <= 10
