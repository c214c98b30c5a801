-- The statements without a valid edit, and the last edits that are upserts.
-- uses: stock_edits
WITH deciding AS (
    FROM stock_edits WHERE table_name = 'stock_statements'
    QUALIFY row_number() OVER (
        PARTITION BY scope_emp_id, period_year, period_month ORDER BY updated_at DESC NULLS LAST, edit_id DESC
    ) = 1
)
SELECT * EXCLUDE (id) FROM stock_statements ANTI JOIN deciding USING (scope_emp_id, period_year, period_month)
UNION ALL
SELECT scope_emp_id, period_year, period_month, d.opening_units, d.secondary_units, d.updated_by,
       if(s.id IS NULL, d.updated_at, s.uploaded_at), d.updated_at
FROM deciding d LEFT JOIN stock_statements s USING (scope_emp_id, period_year, period_month) WHERE action = 'upsert'
