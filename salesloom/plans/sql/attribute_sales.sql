-- Each sale divided evenly among the owners of each of its mapping rows.
-- uses: credited_lines
SELECT id AS sale_id, period_year, period_month, bill_date, stockist_code, hq_code, hq_name, brand,
       canonical_product_code, be_emp_id, quantity / owners AS quantity, amount / owners AS amount
FROM credited_lines
