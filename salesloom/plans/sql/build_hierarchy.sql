-- Managers from the sheet, else from the mapping, else the top.
WITH sheet_ids AS (
    SELECT row_no, slot, trim(named, $WS) AS emp_id
    FROM target_sheet UNPIVOT (named FOR slot IN (emp_id_1, emp_id_2, emp_id_3, manager_emp_id))
    WHERE hq_code IS NOT NULL AND upper(emp_id) NOT IN ('', 'VACANT')
),
mapping_ids AS (
    SELECT id, list_position(['asm_emp_id', 'rsm_emp_id', 'zm_emp_id', 'vp_emp_id'], slot) AS rung,
           trim(named, $WS) AS emp_id
    FROM stockist_mapping UNPIVOT (named FOR slot IN (asm_emp_id, rsm_emp_id, zm_emp_id, vp_emp_id))
    WHERE upper(emp_id) NOT IN ('', 'VACANT')
),
links AS (
    SELECT r.emp_id, m.emp_id AS manager, 'sheet' AS source, row_no AS place, 0 AS rung
    FROM sheet_ids r JOIN sheet_ids m USING (row_no) WHERE m.slot = 'manager_emp_id'
    UNION ALL
    SELECT emp_id, lead(emp_id) OVER (PARTITION BY id ORDER BY rung), 'mapping', id, rung FROM mapping_ids
),
chosen AS (
    SELECT emp_id, first(manager ORDER BY source DESC, place, rung) AS manager, max(source) AS source,
           count(DISTINCT manager) AS candidates
    FROM links WHERE links.manager <> emp_id GROUP BY emp_id
),
people AS (SELECT emp_id FROM sheet_ids UNION SELECT emp_id FROM mapping_ids UNION SELECT 'E1')
SELECT emp_id, if(emp_id = 'E1', NULL, coalesce(manager, 'E1')) AS manager_emp_id,
       if(emp_id = 'E1', 'top', coalesce(source, 'default')) AS basis, coalesce(candidates, 0) AS candidates
FROM people LEFT JOIN chosen USING (emp_id)
