WITH $valid_sales,
priced AS (SELECT * FROM valid_sales WHERE id_fact IS NOT NULL AND revenue IS NOT NULL),
versions AS (
    SELECT dataset, id_fact, count(*) AS versions, sum(revenue) AS all_revenue
    FROM (SELECT DISTINCT dataset, id_fact, tickets, price, revenue FROM priced)
    GROUP BY ALL
)
SELECT dataset, id_fact, versions, source_file AS latest_file, tickets AS latest_tickets,
    price AS latest_price, (all_revenue - revenue)::DECIMAL(22, 2) AS superseded_revenue
FROM priced JOIN versions USING (dataset, id_fact)
WHERE versions > 1
QUALIFY row_number() OVER (PARTITION BY dataset, id_fact ORDER BY source_file DESC, line_no DESC) = 1
