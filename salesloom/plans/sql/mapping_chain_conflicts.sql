-- Rep and manager pairs of the mapping that the hierarchy lacks.
-- uses: mapping_reps, hierarchy_closure
WITH managers AS (
    SELECT id, slot, trim(named, $WS) AS manager
    FROM stockist_mapping UNPIVOT (named FOR slot IN (asm_emp_id, rsm_emp_id, zm_emp_id, vp_emp_id))
    WHERE manager <> ''
)
SELECT id AS mapping_id, stockist_code, r.emp_id AS rep_emp_id, slot, manager AS manager_emp_id,
       CASE WHEN r.emp_id NOT IN (SELECT emp_id FROM employees) THEN 'unknown_rep'
            WHEN manager NOT IN (SELECT emp_id FROM employees) THEN 'unknown_manager'
            ELSE 'not_above' END AS problem
FROM mapping_reps r JOIN managers USING (id)
WHERE NOT EXISTS (FROM hierarchy_closure h WHERE h.emp_id = r.emp_id AND h.root_emp_id = manager)
