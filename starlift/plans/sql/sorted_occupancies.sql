SELECT city, room_type,
    list_sort(list(coalesce(100 * tickets::DOUBLE / nullif(capacity, 0), 0))) AS occupancies
FROM fact_sales JOIN dim_theater USING (theater_id) JOIN dim_room USING (room_id)
JOIN dim_room_type USING (room_type_id)
GROUP BY ALL
