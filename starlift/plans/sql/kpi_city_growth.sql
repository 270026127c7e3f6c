WITH $periods,
totals AS (
    SELECT city, year(period_start)::INT AS show_year,
        (sum(tickets) FILTER (NOT is_prior))::BIGINT AS tickets,
        (sum(tickets) FILTER (is_prior))::BIGINT AS prior_tickets
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_date USING (date_id)
    JOIN periods ON unit = 'year' AND show_date BETWEEN first_day AND final_day
    GROUP BY ALL
)
SELECT *,
    coalesce(100 * (coalesce(tickets, 0) - prior_tickets) / nullif(prior_tickets, 0), 0) AS growth_pct,
    growth_pct >= 10 AS growing,
    CASE WHEN growth_pct >= 10 THEN '#27AE60' WHEN growth_pct >= 0 THEN '#F39C12'
        ELSE '#E74C3C' END AS color
FROM totals
