-- Each team's credited amount per period.
-- uses: team_lines
SELECT emp_id, period_year, period_month, sum(amount_sixths) AS sixths, max(uploaded_at) AS last_uploaded_at
FROM team_lines WHERE period_year IS NOT NULL AND period_month IS NOT NULL GROUP BY ALL
