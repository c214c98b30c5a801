-- Every active employee's figures for month 9 of fiscal 2026.
-- uses: team_sales_and_targets, hierarchy_closure
WITH sums AS (
    SELECT e.emp_id, e.designation,
           coalesce(sum(sixths) FILTER (period_year = 2026 AND period_month = 9), 0) AS month_sixths,
           coalesce(sum(planned) FILTER (period_year = 2026 AND period_month = 9), 0)::DOUBLE AS month_target,
           coalesce(sum(sixths) FILTER (period_year = 2026), 0) AS ytd_sixths,
           coalesce(sum(planned) FILTER (period_year = 2026), 0)::DOUBLE AS ytd_target,
           coalesce(sum(sixths) FILTER (period_year = 2025), 0) AS prior_sixths
    FROM employees e LEFT JOIN team_sales_and_targets t ON t.emp_id = e.emp_id AND t.period_month BETWEEN 1 AND 9
    WHERE e.active GROUP BY ALL
)
SELECT emp_id, designation, (SELECT count(*) FROM hierarchy_closure WHERE root_emp_id = sums.emp_id) AS team_size,
       month_sixths / 6 AS month_sales, month_target, ytd_sixths / 6 AS ytd_sales, ytd_target,
       100 * ytd_sales / nullif(ytd_target, 0) AS achievement_pct, prior_sixths / 6 AS prior_ytd_sales,
       100 * (ytd_sixths - prior_sixths) / nullif(prior_sixths, 0) AS growth_pct
FROM sums
