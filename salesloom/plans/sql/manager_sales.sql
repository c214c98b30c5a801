-- Each team's credited lines summed by period and brand.
-- uses: team_lines
SELECT emp_id, period_year, period_month, brand, sum(quantity_sixths) / 6 AS quantity, sum(amount_sixths) / 6 AS amount,
       coalesce(sum(amount_sixths) FILTER (be_emp_id = emp_id), 0) / 6 AS own_amount
FROM team_lines GROUP BY emp_id, period_year, period_month, brand
