-- Team sales against target, per month and accumulated over the year.
-- uses: team_sales_and_targets
SELECT emp_id, period_year, period_month, sixths / 6 AS sales, planned::DOUBLE AS target,
       100 * sales / nullif(target, 0) AS achievement_pct,
       sum(sixths) OVER so_far / 6 AS ytd_sales, (sum(planned) OVER so_far)::DOUBLE AS ytd_target,
       100 * ytd_sales / nullif(ytd_target, 0) AS ytd_achievement_pct
FROM team_sales_and_targets
WINDOW so_far AS (PARTITION BY emp_id, period_year ORDER BY period_month)
