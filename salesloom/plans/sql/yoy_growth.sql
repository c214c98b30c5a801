-- Each team's month beside the same month a year earlier.
-- uses: team_months
SELECT m.emp_id, m.period_year, m.period_month, m.sixths / 6 AS amount, p.sixths / 6 AS prior_amount,
       100 * (m.sixths - p.sixths) / nullif(p.sixths, 0) AS growth_pct
FROM team_months m
LEFT JOIN team_months p ON p.emp_id = m.emp_id AND p.period_month = m.period_month AND p.period_year = m.period_year - 1
