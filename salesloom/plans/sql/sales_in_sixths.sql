-- Each sale once per mapping row and owner, with the owner's share of it in sixths. Unowned sales stay whole.
-- uses: stockist_owners
SELECT s.*, emp_id AS be_emp_id, coalesce(quantity, 0)::DECIMAL(28, 2) * (6 // greatest(owner_count, 1)) AS units,
       coalesce(amount, 0)::DECIMAL(28, 2) * (6 // greatest(owner_count, 1)) AS sixths
FROM primary_sales s LEFT JOIN stockist_owners USING (stockist_code)
