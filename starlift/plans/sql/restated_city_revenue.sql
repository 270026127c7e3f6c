WITH $superseded
SELECT city, year(show_date)::INT AS show_year, count(*) AS showings,
    sum(tickets)::BIGINT AS tickets, sum(revenue)::DECIMAL(22, 2) AS revenue
FROM fact_sales
ANTI JOIN superseded USING (sale_id)
JOIN dim_theater USING (theater_id)
JOIN dim_date USING (date_id)
GROUP BY 1, 2
