-- Each year and month within the calendar's span, as its own days and as those of a year before.
calendar AS (
    SELECT unnest(generate_series(min(show_date), max(show_date), INTERVAL 1 DAY))::DATE AS show_date
    FROM dim_date
),
spans AS (
    SELECT unit, date_trunc(unit, show_date)::DATE AS period_start,
        min(show_date) AS first_day, max(show_date) AS final_day
    FROM (SELECT show_date, unnest(['year', 'month']) AS unit FROM calendar)
    GROUP BY ALL
),
periods AS (
    SELECT *, false AS is_prior FROM spans
    UNION ALL
    SELECT unit, period_start, (first_day - INTERVAL 1 YEAR)::DATE,
        CASE WHEN final_day = last_day(final_day) THEN last_day(final_day - INTERVAL 1 YEAR)
            ELSE (final_day - INTERVAL 1 YEAR)::DATE END,
        true
    FROM spans
)
