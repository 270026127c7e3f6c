WITH totals AS (
    SELECT title, city, sum(tickets)::BIGINT AS tickets
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_theater USING (theater_id)
    GROUP BY ALL
)
SELECT *, coalesce(100 * tickets / nullif(sum(tickets) OVER (PARTITION BY title), 0), 0) AS share_pct
FROM totals
QUALIFY row_number() OVER (PARTITION BY title ORDER BY tickets DESC, city) = 1
