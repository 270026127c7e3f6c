WITH totals AS (
    SELECT city, year(show_date)::INT AS show_year, sum(revenue)::DECIMAL(22, 2) AS revenue,
        (sum(revenue) FILTER (room_type IN ('VIP', 'XD')))::DECIMAL(22, 2) AS premium_revenue,
        (sum(revenue) FILTER (room_type IN ('2D', '3D')))::DECIMAL(22, 2) AS standard_revenue
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_room_type USING (room_type_id)
    JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN revenue = 0 THEN 0 * premium_revenue ELSE (100 * premium_revenue)::DOUBLE / revenue
        END AS premium_pct,
    coalesce(premium_pct >= 40, false) AS goal_met,
    CASE WHEN goal_met THEN '#27AE60' ELSE '#E74C3C' END AS color
FROM totals
