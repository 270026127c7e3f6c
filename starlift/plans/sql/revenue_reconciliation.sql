WITH $valid_sales
SELECT source_file, count(revenue) AS priced_rows, count(supplied - revenue) AS compared_rows,
    count(*) FILTER (supplied <> revenue) AS mismatched_rows,
    coalesce(sum(revenue) FILTER (supplied IS NOT NULL), 0)::DECIMAL(22, 2) AS computed_revenue,
    coalesce(sum(supplied) FILTER (revenue IS NOT NULL), 0)::DECIMAL(22, 2) AS supplied_revenue,
    coalesce(sum(supplied - revenue), 0)::DECIMAL(22, 2) AS revenue_gap
FROM valid_sales
GROUP BY source_file
