-- The attributed lines of the top manager's team.
-- uses: attribute_sales, downline
SELECT a.*, d.depth FROM attribute_sales a JOIN downline d ON d.emp_id = a.be_emp_id
