-- Each team's monthly sales and target, rounded to four decimals.
-- uses: team_sales_and_targets
SELECT emp_id, period_year, period_month, $FROM_SIXTHS(sixths) AS sales, planned::DECIMAL(28, 4) AS target
FROM team_sales_and_targets
