-- Each team's monthly sales under the updated mapping.
-- uses: updated_owners, hierarchy_closure
WITH sums AS (
    SELECT root_emp_id AS emp_id, period_year, period_month,
           sum(quantity::DECIMAL(28, 2) * (6 // owner_count)) AS quantity,
           sum(amount::DECIMAL(28, 2) * (6 // owner_count)) AS amount
    FROM primary_sales JOIN updated_owners o USING (stockist_code) JOIN hierarchy_closure h ON h.emp_id = o.emp_id
    GROUP BY root_emp_id, period_year, period_month
)
SELECT * REPLACE ($FROM_SIXTHS(quantity) AS quantity, $FROM_SIXTHS(amount) AS amount) FROM sums
