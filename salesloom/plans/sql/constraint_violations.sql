-- The values that break each standing rule.
WITH key_fields AS (
    SELECT table_name, unnest(CASE table_name
        WHEN 'employees' THEN ['emp_id']
        WHEN 'stock_statements' THEN ['scope_emp_id', 'period_year', 'period_month']
        WHEN 'stock_statement_items'
            THEN ['scope_emp_id', 'period_year', 'period_month', 'stockist_code', 'product_code']
    END) AS field, employee, stock
    FROM edit_log
)
SELECT 'unknown_manager' AS rule, manager_emp_id AS value, count(*) AS row_count FROM employees
WHERE manager_emp_id NOT IN (SELECT emp_id FROM employees) GROUP BY manager_emp_id
UNION ALL
SELECT 'repeated_stockist', stockist_code, count(*)
FROM stockist_mapping GROUP BY stockist_code HAVING count(stockist_code) > 1
UNION ALL
SELECT 'repeated_edit', edit_id::VARCHAR, count(*) FROM edit_log GROUP BY edit_id HAVING count(*) > 1
UNION ALL
SELECT 'null_key', table_name || '.' || field, count(*) FROM key_fields
WHERE CASE field WHEN 'emp_id' THEN employee.emp_id IS NULL WHEN 'scope_emp_id' THEN stock.scope_emp_id IS NULL
                 WHEN 'period_year' THEN stock.period_year IS NULL WHEN 'period_month' THEN stock.period_month IS NULL
                 WHEN 'stockist_code' THEN stock.stockist_code IS NULL ELSE stock.product_code IS NULL END
GROUP BY table_name, field
