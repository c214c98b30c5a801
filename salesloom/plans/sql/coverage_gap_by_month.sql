-- Matched and missed sales per month and year.
-- uses: audited_sales
SELECT period_year, period_month, sum(amount)::DECIMAL(28, 2) AS total_amount,
       sum(if(is_mapped, amount, 0))::DECIMAL(28, 2) AS matched_amount,
       sum(if(is_mapped, 0, amount))::DECIMAL(28, 2) AS gap_amount,
       if(total_amount = 0 OR (total_amount < 0 AND period_month IS NOT NULL), 0, 100 * gap_amount / total_amount)
           AS gap_pct
FROM audited_sales GROUP BY period_year, ROLLUP (period_month)
