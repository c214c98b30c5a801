-- The loads in which at least half the rows are repeated.
-- uses: twin_sales
SELECT minute AS upload_group_id, distributor_code, period_year, period_month, count(*) AS row_count,
       count(*) FILTER (is_repeated) AS repeated_rows,
       coalesce(sum(amount) FILTER (is_repeated), 0)::DECIMAL(28, 2) AS repeated_amount,
       min(first_minute) FILTER (is_repeated) AS first_upload_group_id
FROM twin_sales WHERE minute IS NOT NULL GROUP BY ALL HAVING 2 * repeated_rows >= row_count
