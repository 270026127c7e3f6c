WITH totals AS (
    SELECT theater_id, year(show_date)::INT AS show_year, theater, city,
        sum(tickets)::BIGINT AS tickets, sum(capacity)::BIGINT AS capacity,
        coalesce(100 * sum(tickets) / nullif(sum(capacity), 0), 0) AS occupancy_pct
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_room USING (room_id)
    JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT *, 100 * occupancy_pct / 70 AS attainment_pct, occupancy_pct >= 70 AS goal_met,
    CASE WHEN occupancy_pct >= 70 THEN '#27AE60' WHEN occupancy_pct >= 55 THEN '#F39C12'
        ELSE '#E74C3C' END AS color
FROM totals
