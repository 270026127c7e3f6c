SELECT city, period_name, count(*) AS showings, count(DISTINCT title) AS titles
FROM (
    SELECT city, title,
        unnest([strftime(show_date, '%Y-%m'), strftime(show_date, '%Y'), 'all']) AS period_name
    FROM fact_sales JOIN dim_film USING (film_id) JOIN dim_theater USING (theater_id)
    JOIN dim_date USING (date_id)
)
GROUP BY ALL
