WITH $matched_sales,
facts AS (
    SELECT city_key, show_date, tickets, capacity, revenue FROM new_facts
    UNION ALL
    SELECT lower(strip_accents(city)), show_date, tickets, capacity, revenue
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_room USING (room_id)
    JOIN dim_date USING (date_id)
),
totals AS (
    SELECT city_key, year(show_date)::INT AS show_year, count(*) AS showings,
        sum(tickets)::BIGINT AS tickets, sum(capacity)::BIGINT AS capacity,
        sum(revenue)::DECIMAL(22, 2) AS revenue,
        coalesce(100 * sum(tickets) / nullif(sum(capacity), 0), 0) AS occupancy_pct
    FROM facts GROUP BY ALL
)
SELECT *, occupancy_pct >= 70 AS goal_met,
    CASE WHEN occupancy_pct >= 70 THEN '#27AE60' WHEN occupancy_pct >= 55 THEN '#F39C12'
        ELSE '#E74C3C' END AS color
FROM totals
