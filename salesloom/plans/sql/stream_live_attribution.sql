-- Credited sales per owner, stockist and period under the updated mapping.
-- uses: updated_owners
WITH sums AS (
    SELECT emp_id AS be_emp_id, stockist_code, period_year, period_month, count(*) AS row_count,
           sum(quantity::DECIMAL(28, 2) * (6 // greatest(owner_count, 1))) AS quantity,
           sum(amount::DECIMAL(28, 2) * (6 // greatest(owner_count, 1))) AS amount
    FROM primary_sales LEFT JOIN updated_owners USING (stockist_code) GROUP BY ALL
)
SELECT * REPLACE ($FROM_SIXTHS(quantity) AS quantity, $FROM_SIXTHS(amount) AS amount) FROM sums
