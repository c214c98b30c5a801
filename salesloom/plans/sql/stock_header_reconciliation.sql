-- Each statement minus the sum of its items.
WITH items AS (
    SELECT scope_emp_id, period_year, period_month, count(*) AS lines, sum(opening_units) AS opening,
           sum(secondary_units) AS secondary
    FROM stock_statement_items GROUP BY ALL
),
compared AS (
    SELECT *, (coalesce(opening_units, 0) - coalesce(opening, 0))::DECIMAL(28, 2) AS opening_difference,
           (coalesce(secondary_units, 0) - coalesce(secondary, 0))::DECIMAL(28, 2) AS secondary_difference
    FROM stock_statements FULL JOIN items USING (scope_emp_id, period_year, period_month)
)
SELECT scope_emp_id, period_year, period_month,
       CASE WHEN lines IS NULL THEN 'no_items' WHEN id IS NULL THEN 'no_statement'
            WHEN opening_difference = 0 AND secondary_difference = 0 THEN 'agrees' ELSE 'differs' END AS status,
       coalesce(lines, 0) AS item_count, opening_difference, secondary_difference
FROM compared
