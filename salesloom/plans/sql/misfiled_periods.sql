-- The dated sales whose stored period is not their bill's.
SELECT strftime(uploaded_at, '%Y-%m-%d %H:%M') AS upload_group_id, period_year, period_month,
       (year(bill_date) - (month(bill_date) < 4)::INT)::INT AS bill_period_year,
       ((month(bill_date) + 8) % 12 + 1)::INT AS bill_period_month, strftime(bill_date, '%b-%y') AS bill_label,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM primary_sales
WHERE bill_date IS NOT NULL
    AND (period_year IS DISTINCT FROM bill_period_year OR period_month IS DISTINCT FROM bill_period_month)
GROUP BY 1, 2, 3, 4, 5, 6
