SELECT source_file, line_no, copies
FROM (
    SELECT * EXCLUDE (line_no, received_at), min(line_no) AS line_no, count(*) AS copies
    FROM wide_sales
    GROUP BY ALL
)
