-- Each unmapped stockist's totals and first-seen details.
-- uses: unmapped_sales
SELECT stockist_code, arg_min(coalesce(trim(stockist_name, $WS), ''), id) AS stockist_name,
       arg_min(coalesce(trim(COLUMNS(['distributor_code', 'hq_code', 'hq_name']), $WS), ''), id),
       count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       row_number() OVER (ORDER BY total_amount DESC, min(id)) AS position
FROM unmapped_sales GROUP BY stockist_code
