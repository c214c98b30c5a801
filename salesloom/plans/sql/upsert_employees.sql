-- The employees without a valid edit, and the last edits that are upserts.
WITH deciding AS (
    SELECT action, unnest(employee) FROM edit_log
    WHERE table_name = 'employees' AND action IN ('upsert', 'delete') AND employee.emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee.emp_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
)
FROM employees ANTI JOIN deciding USING (emp_id)
UNION ALL
SELECT * EXCLUDE (action) REPLACE (coalesce(is_admin, false) AS is_admin, coalesce(active, true) AS active)
FROM deciding WHERE action = 'upsert'
