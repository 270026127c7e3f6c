WITH totals AS (
    SELECT year(show_date)::INT AS show_year, room_type, count(*) AS showings,
        sum(revenue)::DECIMAL(22, 2) AS revenue
    FROM fact_sales JOIN dim_room_type USING (room_type_id) JOIN dim_date USING (date_id)
    GROUP BY ALL
),
classes AS (
    SELECT show_year,
        (sum(revenue) FILTER (room_type IN ('VIP', 'XD')))::DECIMAL(22, 2) AS premium_revenue,
        (sum(revenue) FILTER (room_type IN ('2D', '3D')))::DECIMAL(22, 2) AS standard_revenue
    FROM totals GROUP BY ALL
)
SELECT *, revenue::DOUBLE / showings AS revenue_per_showing,
    CASE WHEN revenue = 0 THEN 0 * premium_revenue ELSE (100 * premium_revenue)::DOUBLE / revenue
        END AS premium_pct
FROM totals JOIN classes USING (show_year)
