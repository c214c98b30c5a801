-- The upserts and deletes of stock rows that name a scope and a period.
SELECT table_name, action, edit_id, edited_by AS updated_by, edited_at AS updated_at, unnest(stock) FROM edit_log
WHERE action IN ('upsert', 'delete')
  AND stock.scope_emp_id IS NOT NULL AND stock.period_year IS NOT NULL AND stock.period_month IS NOT NULL
