-- Holders outside the top manager's team, and holders who are no employees.
-- uses: downline
SELECT year, month_num, emp_id, 'outside_downline' AS finding FROM targets
WHERE emp_id NOT IN (SELECT emp_id FROM downline)
UNION
SELECT year, month_num, emp_id, 'not_an_employee' FROM targets ANTI JOIN employees USING (emp_id)
