WITH $showings,
$periods,
city_years AS (
    SELECT year(period_start) AS show_year, city,
        coalesce(sum(tickets) FILTER (NOT is_prior), 0) AS tickets,
        sum(tickets) FILTER (is_prior) AS prior_tickets, sum(revenue) FILTER (is_prior) AS prior_revenue,
        bool_or(NOT is_prior) AS sold
    FROM showings JOIN periods ON unit = 'year' AND show_date BETWEEN first_day AND final_day
    GROUP BY year(period_start), city
),
cities AS (
    SELECT show_year, sum(prior_revenue) AS prior_revenue,
        count(*) FILTER (100 * (tickets - prior_tickets) / nullif(prior_tickets, 0) >= 10) AS growing_cities,
        first(city ORDER BY tickets DESC, city) FILTER (sold) AS top_city
    FROM city_years GROUP BY ALL
),
titles AS (
    SELECT show_year, count(*) FILTER (100 * tickets / nullif(capacity, 0) >= 70) AS high_demand_titles,
        first(title ORDER BY tickets DESC, title) AS top_film
    FROM (SELECT show_year, title, sum(tickets) AS tickets, sum(capacity) AS capacity FROM showings GROUP BY ALL)
    GROUP BY ALL
),
weekdays AS (
    SELECT show_year, count(*) FILTER (occupancy >= 75) AS peak_weekdays
    FROM (
        SELECT show_year, weekday_name, 100 * sum(tickets) / nullif(sum(capacity), 0) AS occupancy
        FROM showings GROUP BY ALL)
    GROUP BY ALL
),
years AS (
    SELECT show_year, count(*) AS showings, sum(tickets)::BIGINT AS tickets,
        sum(revenue)::DECIMAL(22, 2) AS revenue,
        coalesce(100 * sum(tickets) / nullif(sum(capacity), 0), 0) AS occupancy_pct,
        sum(revenue) FILTER (room_type IN ('VIP', 'XD')) AS premium
    FROM showings GROUP BY ALL
)
SELECT years.* EXCLUDE (premium),
    CASE WHEN revenue = 0 THEN 0 * premium ELSE (100 * premium)::DOUBLE / revenue END AS premium_pct,
    coalesce((100 * (revenue - prior_revenue))::DOUBLE / nullif(prior_revenue, 0), 0) AS revenue_growth_pct,
    high_demand_titles, peak_weekdays, growing_cities, top_film, top_city
FROM years JOIN cities USING (show_year) JOIN titles USING (show_year) JOIN weekdays USING (show_year)
