-- The stored sales together with the accepted report lines.
-- uses: report_lines
SELECT period_year, period_month, canonical_brand AS brand, count(*) AS row_count, count(file_name) AS added_rows,
       coalesce(sum(quantity), 0)::DECIMAL(28, 2) AS quantity, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (FROM primary_sales UNION ALL BY NAME FROM report_lines) LEFT JOIN product_clubbing USING (raw_product_code)
GROUP BY period_year, period_month, canonical_brand
