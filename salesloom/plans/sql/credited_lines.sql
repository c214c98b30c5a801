-- One row per sale, mapping row and owner, with the owner's share in exact sixths.
-- uses: clubbed_sales, stockist_owners
SELECT s.*, o.mapping_id, o.emp_id AS be_emp_id, greatest(o.owner_count, 1) AS owners,
       coalesce(s.quantity, 0)::DECIMAL(30, 2) * (6 // owners) AS quantity_sixths,
       coalesce(s.amount, 0)::DECIMAL(30, 2) * (6 // owners) AS amount_sixths
FROM clubbed_sales s LEFT JOIN stockist_owners o ON o.stockist_code = s.stockist_code
