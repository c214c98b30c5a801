-- Each period's first-sent and repeated rows.
-- uses: twin_sales
SELECT period_year, period_month, count(*) FILTER (NOT is_repeated) AS kept_rows,
       count(*) FILTER (is_repeated) AS removed_rows,
       coalesce(sum(amount) FILTER (NOT is_repeated), 0)::DECIMAL(28, 2) AS kept_amount,
       coalesce(sum(amount) FILTER (is_repeated), 0)::DECIMAL(28, 2) AS removed_amount
FROM twin_sales GROUP BY ALL
