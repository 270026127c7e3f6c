WITH weeks AS (
    SELECT film_id,
        CASE WHEN show_date < release_date THEN 0 ELSE (show_date - release_date) // 7 + 1 END::INT AS week_no,
        count(*) AS showings, sum(tickets)::BIGINT AS tickets, sum(capacity) AS capacity
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_room USING (room_id)
    JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT run.* EXCLUDE (capacity),
    (sum(run.tickets) OVER (PARTITION BY run.film_id ORDER BY run.week_no))::BIGINT AS cumulative_tickets,
    coalesce(100 * run.tickets / nullif(run.capacity, 0), 0) AS occupancy_pct,
    CASE WHEN earlier.tickets = 0 THEN 0 ELSE 100 * run.tickets / earlier.tickets END AS hold_pct,
    occupancy_pct >= 70 AS high_demand
FROM weeks AS run
LEFT JOIN weeks AS earlier ON earlier.film_id = run.film_id AND earlier.week_no = run.week_no - 1
