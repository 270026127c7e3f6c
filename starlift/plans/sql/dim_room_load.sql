WITH $matched_sales
SELECT min(room_title) AS room_title, room_number, capacity
FROM matched_sales
WHERE offers_room AND room_id IS NULL
GROUP BY room_title_key, room_number, capacity
