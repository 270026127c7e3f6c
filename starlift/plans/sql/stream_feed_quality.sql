WITH $valid_sales
SELECT dataset, received_at::DATE AS received_date, count(*) AS row_count,
    count(*) FILTER (blank) AS blank_rows,
    count(*) FILTER (NOT blank AND tickets IS NULL) AS bad_tickets,
    count(*) FILTER (NOT blank AND price IS NULL) AS bad_prices,
    count(*) FILTER (NOT blank AND show_date IS NULL) AS bad_dates,
    100 * count(*) FILTER (offers_film AND offers_theater AND offers_room
        AND (room_type || show_date || weekday_name || tickets || price) IS NOT NULL)
        / count(*) AS complete_pct
FROM valid_sales
GROUP BY ALL
