WITH $periods,
totals AS (
    SELECT city, year(period_start)::INT AS show_year,
        sum(tickets) FILTER (NOT is_prior) AS tickets, sum(tickets) FILTER (is_prior) AS prior_tickets,
        sum(revenue) FILTER (NOT is_prior) AS revenue, sum(revenue) FILTER (is_prior) AS prior_revenue,
        sum(capacity) FILTER (NOT is_prior) AS capacity,
        sum(revenue) FILTER (NOT is_prior AND room_type IN ('VIP', 'XD')) AS premium
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_room USING (room_id)
    JOIN dim_room_type USING (room_type_id) JOIN dim_date USING (date_id)
    JOIN periods ON unit = 'year' AND show_date BETWEEN first_day AND final_day
    GROUP BY city, period_start
),
measured (city, show_year, kpi, target, near, praise, part, total) AS (
    SELECT city, show_year, 'occupancy', 70, 55, 'Goal met', tickets::DECIMAL(28, 2),
        capacity::DECIMAL(28, 2)
    FROM totals WHERE tickets IS NOT NULL
    UNION ALL
    SELECT city, show_year, 'premium_share', 40, 40, 'Goal met', premium, revenue
    FROM totals WHERE tickets IS NOT NULL
    UNION ALL
    SELECT city, show_year, 'revenue_growth', 15, 0, 'Goal met',
        coalesce(revenue, 0) - coalesce(prior_revenue, 0), prior_revenue
    FROM totals
    UNION ALL
    SELECT city, show_year, 'ticket_growth', 10, 0, 'Growing',
        (coalesce(tickets, 0) - coalesce(prior_tickets, 0))::BIGINT, prior_tickets::BIGINT
    FROM totals
)
SELECT city, show_year, kpi,
    coalesce((100 * part)::DOUBLE / nullif(total, 0), 0 * part) AS value, target::DOUBLE AS target,
    CASE WHEN value >= target THEN praise ELSE 'Below goal' END AS status,
    CASE WHEN value >= target THEN '#27AE60' WHEN value >= near THEN '#F39C12' ELSE '#E74C3C' END AS color
FROM measured
