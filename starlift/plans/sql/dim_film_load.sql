WITH $matched_sales
SELECT min(title) AS title, min(genre) AS genre, min(rating) AS rating, runtime, release_date
FROM matched_sales
WHERE offers_film AND film_id IS NULL
GROUP BY title_key, genre_key, rating_key, runtime, release_date
