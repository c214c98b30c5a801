-- The sales that have a period, with empty text as null and an empty amount as 0.
SELECT id, period_year, period_month, bill_date, nullif(COLUMNS('_code|_name|mr_emp_id'), ''), quantity,
       coalesce(amount, 0) AS amount, uploaded_at, nullif(uploaded_by, '') AS uploaded_by
FROM primary_sales WHERE period_year IS NOT NULL AND period_month IS NOT NULL
