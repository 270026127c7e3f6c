-- The feed's rows with the reason, if any, why each is no sale.
$valid_sales,
known_theaters AS (
    SELECT theater_key, city_key, true AS known FROM valid_sales WHERE offers_theater
    UNION
    SELECT lower(strip_accents(theater)), lower(strip_accents(city)), true FROM dim_theater
),
checked_sales AS (
    SELECT *, CASE
        WHEN blank THEN 'blank'
        WHEN tickets IS NULL THEN 'tickets'
        WHEN price IS NULL THEN 'price'
        WHEN revenue IS NULL THEN 'revenue'
        WHEN NOT offers_film THEN 'film'
        WHEN NOT offers_room THEN 'room'
        WHEN room_type IS NULL THEN 'room_type'
        WHEN show_date IS NULL THEN 'date'
        WHEN theater IS NULL OR city IS NULL THEN 'theater'
        WHEN known IS NULL THEN 'unknown_theater' END AS reason
    FROM valid_sales LEFT JOIN known_theaters USING (theater_key, city_key)
)
