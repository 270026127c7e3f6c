WITH $valid_sales,
delays AS (
    SELECT dataset, date_diff('month', show_date, received_at::DATE)::INT AS months_late,
        count(*) AS row_count, coalesce(sum(tickets), 0)::BIGINT AS tickets
    FROM valid_sales WHERE show_date IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * sum(row_count) OVER (PARTITION BY dataset ORDER BY months_late)
    / sum(row_count) OVER (PARTITION BY dataset) AS arrived_pct
FROM delays
