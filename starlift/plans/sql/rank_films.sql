WITH totals AS (
    SELECT year(show_date)::INT AS show_year, title, sum(tickets)::BIGINT AS tickets
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT *, (dense_rank() OVER (PARTITION BY show_year ORDER BY tickets DESC))::INT AS ticket_rank
FROM totals
