-- Everyone's new manager, and their walk upward under the old managers and under the new.
-- uses: build_hierarchy, hierarchy_health
WITH RECURSIVE merged AS (
    SELECT e.emp_id, e.manager_emp_id AS manager_before,
           if(e.emp_id = 'E1', NULL, coalesce(d.manager_emp_id, s.emp_id, 'E1')) AS manager_after,
           CASE WHEN e.emp_id = 'E1' THEN 'top' WHEN d.emp_id IS NOT NULL THEN d.basis
                WHEN s.emp_id IS NOT NULL THEN 'stored' ELSE 'default' END AS basis
    FROM employees e
    LEFT JOIN (
        FROM build_hierarchy WHERE basis IN ('sheet', 'mapping') AND manager_emp_id IN (SELECT emp_id FROM employees)
    ) d ON d.emp_id = e.emp_id
    LEFT JOIN employees s ON s.emp_id = e.manager_emp_id AND s.emp_id <> e.emp_id
),
below_top(emp_id, links) AS (
    SELECT emp_id, 0 FROM merged WHERE emp_id = 'E1' OR manager_after NOT IN (SELECT emp_id FROM employees)
    UNION ALL
    SELECT m.emp_id, b.links + 1 FROM below_top b JOIN merged m ON m.manager_after = b.emp_id
)
SELECT m.*, h.status AS status_before, h.links AS links_before,
       CASE WHEN b.links IS NULL THEN 'cycle' WHEN 'E1' IN (SELECT emp_id FROM employees) THEN 'connected'
            ELSE 'missing_manager' END AS status_after,
       b.links AS links_after
FROM merged m JOIN hierarchy_health h USING (emp_id) LEFT JOIN below_top b USING (emp_id)
