WITH $showings,
marked AS (
    SELECT *, show_date BETWEEN '2021-02-01' AND '2021-06-30' AS in_period,
        show_date BETWEEN '2020-02-01' AND '2020-06-30' AS in_prior, room_type IN ('3D', 'VIP') AS chosen
    FROM showings WHERE genre IN ('Comedia', 'Drama', 'Terror')
),
totals AS (
    SELECT city, (sum(tickets) FILTER (in_period AND chosen))::BIGINT AS tickets,
        (sum(revenue) FILTER (in_period AND chosen))::DECIMAL(22, 2) AS revenue,
        (sum(revenue) FILTER (in_prior AND chosen))::DECIMAL(22, 2) AS prior_revenue,
        (sum(revenue) FILTER (in_period AND room_type IN ('VIP', 'XD')))::DECIMAL(22, 2) AS premium_revenue,
        sum(capacity) FILTER (in_period AND chosen) AS capacity
    FROM marked GROUP BY city HAVING bool_or(in_period AND chosen)
)
SELECT * EXCLUDE (capacity), coalesce(100 * tickets / nullif(capacity, 0), 0) AS occupancy_pct,
    coalesce((100 * (revenue - prior_revenue))::DOUBLE / nullif(prior_revenue, 0), 0) AS growth_pct,
    (dense_rank() OVER (ORDER BY tickets DESC))::INT AS ticket_rank
FROM totals
QUALIFY city IN (SELECT city FROM dim_theater WHERE zone_name = 'Centro')
