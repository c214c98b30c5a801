-- The attributed lines that have an owner.
-- uses: attribute_sales
FROM attribute_sales WHERE be_emp_id IS NOT NULL
