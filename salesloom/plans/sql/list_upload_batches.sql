-- The sales grouped by upload minute and period.
SELECT strftime(uploaded_at, '%Y-%m-%d %H:%M') AS upload_group_id, period_year, period_month, count(*) AS row_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount, min(uploaded_at) AS uploaded_at, min(uploaded_by) AS uploaded_by
FROM primary_sales GROUP BY 1, 2, 3
