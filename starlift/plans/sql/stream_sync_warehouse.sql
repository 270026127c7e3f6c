WITH $matched_sales
SELECT show_date, room_type, count(*) AS distinct_facts, sum(tickets)::BIGINT AS tickets,
    sum(revenue)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT DISTINCT title_key, genre_key, rating_key, runtime, release_date, theater_key, city_key,
        room_number, capacity, show_date, room_type, tickets, price, revenue
    FROM new_facts
)
GROUP BY ALL
