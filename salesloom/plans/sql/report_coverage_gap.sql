-- The gap of the accepted report lines, per period and overall.
-- uses: report_lines
SELECT period_year, period_month, count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(amount) FILTER (is_gap), 0)::DECIMAL(28, 2) AS gap_amount,
       if(total_amount = 0, 0, 100 * gap_amount / total_amount) AS gap_pct
FROM report_lines GROUP BY GROUPING SETS ((period_year, period_month), ())
