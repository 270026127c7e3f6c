-- The stored facts whose tickets and price are not among those of their showing's latest load.
$matched_sales,
versions AS (
    SELECT [film_id, theater_id, room_id, date_id, room_type_id] AS showing, loaded_at, sale_id,
        NULL::VARCHAR AS source_file, NULL::BIGINT AS line_no, tickets, price, revenue
    FROM fact_sales
    UNION ALL
    SELECT [film_id, theater_id, room_id, date_id, room_type_id], 'infinity'::TIMESTAMP, NULL,
        source_file, line_no, tickets::INT, price::DECIMAL(10, 2), revenue::DECIMAL(12, 2)
    FROM matched_sales
    WHERE film_id + theater_id + room_id + date_id + room_type_id IS NOT NULL
        AND stored_sale_id IS NULL AND revenue IS NOT NULL
),
latest AS (
    FROM versions QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY showing)
),
replacements AS (
    FROM latest
    QUALIFY row_number() OVER (
        PARTITION BY showing ORDER BY sale_id DESC, source_file DESC, line_no DESC
    ) = 1
),
superseded AS (
    SELECT fact.sale_id, fact.tickets, fact.price, fact.revenue, fix.sale_id AS new_sale_id,
        fix.source_file AS new_source_file, fix.line_no AS new_line_no,
        fix.tickets AS new_tickets, fix.price AS new_price
    FROM (FROM versions ANTI JOIN latest USING (showing, tickets, price)) AS fact
    JOIN replacements AS fix USING (showing)
)
