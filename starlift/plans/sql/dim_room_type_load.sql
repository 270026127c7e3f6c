WITH $valid_sales
SELECT DISTINCT list_position(['2D', '3D', 'VIP', 'XD'], room_type)::BIGINT AS room_type_id, room_type
FROM valid_sales
WHERE room_type IS NOT NULL
