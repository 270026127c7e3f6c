WITH weekdays AS (
    SELECT city, weekday_name, sum(tickets)::DOUBLE AS mean_tickets, sum(capacity)::DOUBLE AS mean_capacity
    FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_room USING (room_id)
    JOIN dim_date USING (date_id)
    GROUP BY ALL
),
means AS (
    SELECT * FROM weekdays
    UNION ALL
    SELECT city, '(all)', avg(mean_tickets), avg(mean_capacity) FROM weekdays GROUP BY city
)
SELECT *, coalesce(100 * mean_tickets / nullif(mean_capacity, 0), 0) AS occupancy_pct,
    occupancy_pct >= 75 AS peak,
    CASE WHEN occupancy_pct >= 75 THEN '#27AE60' WHEN occupancy_pct >= 55 THEN '#F39C12'
        ELSE '#E74C3C' END AS color
FROM means
