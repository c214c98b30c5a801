-- The top manager's team.
-- uses: hierarchy_closure
SELECT emp_id, depth FROM hierarchy_closure WHERE root_emp_id = 'E1'
