SELECT 'dim_film' AS table_name, count(*) AS row_count,
    count(*) - count(DISTINCT film_id) AS repeated_ids,
    count(*) - count(DISTINCT (lower(strip_accents(title)), lower(strip_accents(genre)),
        lower(strip_accents(rating)), runtime, release_date)) AS repeated_identities,
    count(*) FILTER (length(title) > 200 OR length(genre) > 60 OR length(rating) > 10
        OR runtime NOT BETWEEN 1 AND 600) AS limit_breaks,
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_film USING (film_id)) AS orphan_facts,
    (SELECT count(*) FROM dim_film ANTI JOIN fact_sales USING (film_id)) AS unused_members
FROM dim_film
UNION ALL
SELECT 'dim_theater', count(*), count(*) - count(DISTINCT theater_id),
    count(*) - count(DISTINCT (lower(strip_accents(theater)), lower(strip_accents(city)))),
    count(*) FILTER (length(theater) > 200 OR length(city) > 100 OR length(zone_name) > 100),
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_theater USING (theater_id)),
    (SELECT count(*) FROM dim_theater ANTI JOIN fact_sales USING (theater_id))
FROM dim_theater
UNION ALL
SELECT 'dim_room', count(*), count(*) - count(DISTINCT room_id),
    count(*) - count(DISTINCT (lower(strip_accents(room_title)), room_number, capacity)),
    count(*) FILTER (length(room_title) > 100 OR room_number < 1 OR capacity NOT BETWEEN 1 AND 1000),
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_room USING (room_id)),
    (SELECT count(*) FROM dim_room ANTI JOIN fact_sales USING (room_id))
FROM dim_room
UNION ALL
SELECT 'dim_date', count(*), count(*) - count(DISTINCT date_id),
    count(*) - count(DISTINCT show_date), count(*) FILTER (length(weekday_name) > 20),
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_date USING (date_id)),
    (SELECT count(*) FROM dim_date ANTI JOIN fact_sales USING (date_id))
FROM dim_date
UNION ALL
SELECT 'dim_room_type', count(*), count(*) - count(DISTINCT room_type_id),
    count(*) - count(DISTINCT lower(strip_accents(room_type))),
    count(*) FILTER (room_type NOT IN ('2D', '3D', 'VIP', 'XD')),
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_room_type USING (room_type_id)),
    (SELECT count(*) FROM dim_room_type ANTI JOIN fact_sales USING (room_type_id))
FROM dim_room_type
UNION ALL
SELECT 'fact_sales', count(*), count(*) - count(DISTINCT sale_id),
    count(*) - count(DISTINCT (film_id, theater_id, room_id, date_id, room_type_id, tickets, price)),
    count(*) FILTER (tickets < 1 OR price <= 0),
    count(*) FILTER (film_id NOT IN (SELECT film_id FROM dim_film)
        OR theater_id NOT IN (SELECT theater_id FROM dim_theater)
        OR room_id NOT IN (SELECT room_id FROM dim_room)
        OR date_id NOT IN (SELECT date_id FROM dim_date)
        OR room_type_id NOT IN (SELECT room_type_id FROM dim_room_type)),
    0
FROM fact_sales
