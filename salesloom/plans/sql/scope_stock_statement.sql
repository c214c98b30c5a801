-- Each statement with the units credited to its scope's team.
-- uses: team_lines
WITH bought AS (
    SELECT emp_id AS scope_emp_id, period_year, period_month, sum(quantity_sixths) AS sixths
    FROM team_lines GROUP BY ALL
)
SELECT scope_emp_id, period_year, period_month, coalesce(opening_units, 0) AS opening_units,
       coalesce(sixths, 0) / 6 AS primary_units, coalesce(secondary_units, 0) AS secondary_units,
       (6 * coalesce(s.opening_units, 0) + coalesce(sixths, 0) - 6 * coalesce(s.secondary_units, 0)) / 6
           AS closing_units
FROM stock_statements s LEFT JOIN bought USING (scope_emp_id, period_year, period_month)
