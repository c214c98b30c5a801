-- The stored sales with April 2026 taken from the reports instead.
-- uses: report_lines
SELECT period_year, period_month, count(*) AS row_count, count(DISTINCT stockist_code) AS stockists,
       coalesce(sum(quantity), 0)::DECIMAL(28, 2) AS quantity, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (
    FROM primary_sales WHERE period_year IS DISTINCT FROM 2026 OR period_month IS DISTINCT FROM 1
    UNION ALL BY NAME
    FROM report_lines WHERE period_year = 2026 AND period_month = 1
)
GROUP BY period_year, period_month
