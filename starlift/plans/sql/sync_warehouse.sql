WITH $matched_sales,
counts (table_name, rows_before, rows_added) AS (
    SELECT 'dim_film', (SELECT count(*) FROM dim_film),
        count(DISTINCT (title_key, genre_key, rating_key, runtime, release_date))
    FROM matched_sales WHERE offers_film AND film_id IS NULL
    UNION ALL
    SELECT 'dim_theater', (SELECT count(*) FROM dim_theater), count(DISTINCT (theater_key, city_key))
    FROM matched_sales WHERE offers_theater AND theater_id IS NULL
    UNION ALL
    SELECT 'dim_room', (SELECT count(*) FROM dim_room),
        count(DISTINCT (room_title_key, room_number, capacity))
    FROM matched_sales WHERE offers_room AND room_id IS NULL
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(DISTINCT show_date)
    FROM matched_sales WHERE date_id IS NULL
    UNION ALL
    SELECT 'dim_room_type', (SELECT count(*) FROM dim_room_type), count(DISTINCT room_type)
    FROM matched_sales WHERE room_type_id IS NULL
    UNION ALL
    SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), count(*) FROM new_facts
)
SELECT *, rows_before + rows_added AS rows_after, 0::BIGINT AS replay_added FROM counts
