WITH $periods,
totals AS (
    SELECT city, year(period_start)::INT AS show_year, count(*) FILTER (NOT is_prior) AS showings,
        (sum(revenue) FILTER (NOT is_prior))::DECIMAL(22, 2) AS revenue,
        (sum(revenue) FILTER (is_prior))::DECIMAL(22, 2) AS prior_revenue
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_date USING (date_id)
    JOIN periods ON unit = 'year' AND show_date BETWEEN first_day AND final_day
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / showings AS revenue_per_showing,
    coalesce((100 * (coalesce(revenue, 0) - prior_revenue))::DOUBLE / nullif(prior_revenue, 0), 0) AS growth_pct,
    growth_pct >= 15 AS goal_met,
    CASE WHEN growth_pct >= 15 THEN '#27AE60' WHEN growth_pct >= 0 THEN '#F39C12'
        ELSE '#E74C3C' END AS color
FROM totals
