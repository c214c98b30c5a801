-- The dated lines of stockists without a rep, with subtotals.
-- uses: no_rep_lines
SELECT CASE grouping(period_year, stockist_code) WHEN 0 THEN 'stockist' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       period_year, period_month, stockist_code, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM no_rep_lines WHERE period_year IS NOT NULL
GROUP BY GROUPING SETS ((period_year, period_month, stockist_code), (period_year, period_month), ())
