-- Each employee's walk upward, one link at a time, until it stops or meets itself.
WITH RECURSIVE walk(emp_id, path, next_id) AS (
    SELECT emp_id, [emp_id], manager_emp_id FROM employees
    UNION ALL
    SELECT w.emp_id, list_append(w.path, e.emp_id), e.manager_emp_id
    FROM walk w JOIN employees e ON e.emp_id = w.next_id
    WHERE w.path[-1] <> 'E1' AND NOT list_contains(w.path, e.emp_id)
),
ends AS (
    SELECT *, CASE WHEN path[-1] = 'E1' THEN 'connected' WHEN next_id IS NULL THEN 'no_manager'
                   WHEN list_contains(path, next_id) THEN 'cycle' ELSE 'missing_manager' END AS status
    FROM walk QUALIFY len(path) = max(len(path)) OVER (PARTITION BY emp_id)
)
SELECT emp_id, status, if(status = 'cycle', list_min(path[list_position(path, next_id):]), path[-1]) AS end_emp_id,
       if(status = 'cycle', NULL, len(path) - 1)::INT AS links,
       (SELECT count(*) FROM employees e WHERE e.manager_emp_id = ends.emp_id AND e.emp_id <> ends.emp_id)
           AS direct_reports
FROM ends
