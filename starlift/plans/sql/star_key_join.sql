WITH $matched_sales
SELECT source_file, line_no, film_id, theater_id, room_id, date_id, room_type_id, stored_sale_id
FROM matched_sales
WHERE film_id IS NOT NULL AND theater_id IS NOT NULL AND room_id IS NOT NULL
    AND date_id IS NOT NULL AND room_type_id IS NOT NULL
