WITH $periods,
totals AS (
    SELECT theater_id, period_start AS month_start,
        (sum(revenue) FILTER (NOT is_prior))::DECIMAL(22, 2) AS revenue,
        (sum(revenue) FILTER (is_prior))::DECIMAL(22, 2) AS prior_revenue,
        (sum(tickets) FILTER (NOT is_prior))::BIGINT AS tickets,
        (sum(tickets) FILTER (is_prior))::BIGINT AS prior_tickets
    FROM fact_sales JOIN dim_date USING (date_id)
    JOIN periods ON unit = 'month' AND show_date BETWEEN first_day AND final_day
    GROUP BY ALL
)
SELECT *,
    coalesce((100 * (coalesce(revenue, 0) - prior_revenue))::DOUBLE / nullif(prior_revenue, 0), 0)
        AS revenue_growth_pct,
    coalesce(100 * (coalesce(tickets, 0) - prior_tickets) / nullif(prior_tickets, 0), 0)
        AS ticket_growth_pct
FROM totals
