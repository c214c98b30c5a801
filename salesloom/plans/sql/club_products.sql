-- Sales per period and canonical product.
-- uses: clubbed_sales
SELECT period_year, period_month, brand, canonical_product_code, count(*) AS line_count,
       count(*) FILTER (canonical_product_code <> raw_product_code) AS relabelled_lines,
       count(*) FILTER (NOT is_listed) AS unknown_lines,
       coalesce(sum(quantity), 0)::DECIMAL(28, 2) AS quantity, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM clubbed_sales GROUP BY period_year, period_month, brand, canonical_product_code
