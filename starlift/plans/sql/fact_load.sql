WITH $matched_sales
SELECT source_file, line_no, coalesce(date_id, strftime(show_date, '%Y%m%d')::BIGINT) AS date_id,
    coalesce(room_type_id, list_position(['2D', '3D', 'VIP', 'XD'], room_type)) AS room_type_id,
    title_key, theater_key, city_key, capacity, tickets, price, revenue
FROM new_facts
