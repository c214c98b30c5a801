-- The item lines without a valid edit, and the last edits that are upserts.
-- uses: stock_edits
WITH deciding AS (
    FROM stock_edits
    WHERE table_name = 'stock_statement_items' AND stockist_code IS NOT NULL AND product_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY scope_emp_id, period_year, period_month, stockist_code, product_code
        ORDER BY updated_at DESC NULLS LAST, edit_id DESC
    ) = 1
)
SELECT scope_emp_id, period_year, period_month, stockist_code, product_code, opening_units, secondary_units, sale_rate,
       updated_by, updated_at
FROM (
    FROM stock_statement_items
    ANTI JOIN deciding USING (scope_emp_id, period_year, period_month, stockist_code, product_code)
    UNION ALL BY NAME
    FROM deciding WHERE action = 'upsert'
)
