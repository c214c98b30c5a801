-- Everyone below each employee. A walk down can only loop through its own root.
WITH RECURSIVE below(root_emp_id, emp_id, depth) AS (
    SELECT emp_id, emp_id, 0 FROM employees
    UNION ALL
    SELECT b.root_emp_id, e.emp_id, b.depth + 1
    FROM below b JOIN employees e ON e.manager_emp_id = b.emp_id AND e.emp_id <> b.root_emp_id
)
FROM below
