WITH $valid_sales
SELECT strftime(show_date, '%Y%m%d')::BIGINT AS date_id, show_date,
    year(show_date)::INT AS show_year, month(show_date)::INT AS show_month,
    day(show_date)::INT AS show_day, coalesce(min(weekday_name), dayname(show_date)) AS weekday_name
FROM valid_sales ANTI JOIN dim_date USING (show_date)
WHERE show_date IS NOT NULL
GROUP BY show_date
