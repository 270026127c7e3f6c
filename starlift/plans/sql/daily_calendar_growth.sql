WITH $periods,
sold AS (
    SELECT city, show_date, sum(revenue) AS revenue
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_date USING (date_id)
    GROUP BY ALL
),
grid AS (
    SELECT city, unnest((SELECT list(show_date) FROM calendar)) AS show_date
    FROM (SELECT DISTINCT city FROM dim_theater)
),
daily AS (
    SELECT city, show_date, coalesce(sold.revenue, 0)::DECIMAL(22, 2) AS revenue,
        coalesce(sum(sold.revenue) OVER (PARTITION BY city, year(show_date) ORDER BY show_date), 0)
            ::DECIMAL(22, 2) AS ytd_revenue
    FROM grid LEFT JOIN sold USING (city, show_date)
)
SELECT today.*, coalesce(earlier.revenue, 0) AS prior_revenue,
    coalesce(earlier.ytd_revenue, 0) AS prior_ytd_revenue,
    coalesce((100 * (today.ytd_revenue - earlier.ytd_revenue))::DOUBLE / nullif(earlier.ytd_revenue, 0), 0)
        AS ytd_growth_pct
FROM daily AS today
LEFT JOIN daily AS earlier
    ON earlier.city = today.city AND earlier.show_date = (today.show_date - INTERVAL 1 YEAR)::DATE
