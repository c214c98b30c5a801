-- The unmapped codes of each month, numbered from the largest.
-- uses: audited_sales
SELECT period_year, period_month, code AS stockist_code, sum(amount)::DECIMAL(28, 2) AS amount,
       row_number() OVER (PARTITION BY period_year, period_month ORDER BY sum(amount) DESC, code) AS position
FROM audited_sales WHERE NOT is_mapped GROUP BY period_year, period_month, code
