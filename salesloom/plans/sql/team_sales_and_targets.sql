-- Each team's amount, in sixths, beside its target in currency.
-- uses: team_months, manager_targets
SELECT emp_id, period_year, period_month, coalesce(sixths, 0) AS sixths, coalesce(val_target, 0) * 100000 AS planned
FROM team_months
FULL JOIN (SELECT *, fiscal_year AS period_year, month_num AS period_month FROM manager_targets)
USING (emp_id, period_year, period_month)
