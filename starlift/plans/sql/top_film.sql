WITH totals AS (
    SELECT city, show_date, title, sum(tickets)::BIGINT AS tickets
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_theater USING (theater_id)
    JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT *,
    coalesce(100 * tickets / nullif(sum(tickets) OVER (PARTITION BY city, show_date), 0), 0) AS share_pct
FROM totals
QUALIFY row_number() OVER (PARTITION BY city, show_date ORDER BY tickets DESC, title) = 1
