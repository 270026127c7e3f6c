WITH $matched_sales
SELECT min(theater) AS theater, min(city) AS city, min(zone_name) AS zone_name
FROM matched_sales
WHERE offers_theater AND theater_id IS NULL
GROUP BY theater_key, city_key
