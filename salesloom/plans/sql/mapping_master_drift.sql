-- Each stockist's last mapping row compared with its last master row.
-- uses: refresh_stockist_mapping
WITH live AS (
    FROM (SELECT id, nullif(trim(COLUMNS(* EXCLUDE (id)), $WS), '') FROM stockist_mapping)
    WHERE stockist_code IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY stockist_code)
),
compared AS (
    SELECT stockist_code, id AS mapping_id, master_row_no, concat_ws(',',
        if(l.distributor_code IS DISTINCT FROM m.distributor_code, 'distributor_code', NULL),
        if(l.hq_code IS DISTINCT FROM m.hq_code, 'hq_code', NULL),
        if(list_sort(list_distinct([l.be_emp_id_1, l.be_emp_id_2, l.be_emp_id_3]))
           <> list_sort(list_distinct([m.be_emp_id_1, m.be_emp_id_2, m.be_emp_id_3])), 'reps', NULL),
        if(l.asm_emp_id IS DISTINCT FROM m.asm_emp_id, 'asm_emp_id', NULL),
        if(l.rsm_emp_id IS DISTINCT FROM m.rsm_emp_id, 'rsm_emp_id', NULL),
        if(l.zm_emp_id IS DISTINCT FROM m.zm_emp_id, 'zm_emp_id', NULL),
        if(l.vp_emp_id IS DISTINCT FROM m.vp_emp_id, 'vp_emp_id', NULL)
    ) AS differing
    FROM live l FULL JOIN refresh_stockist_mapping m USING (stockist_code)
)
SELECT stockist_code,
       CASE WHEN master_row_no IS NULL THEN 'only_live' WHEN mapping_id IS NULL THEN 'only_master'
            ELSE 'changed' END AS status,
       if(status = 'changed', differing, NULL) AS changed_fields, mapping_id, master_row_no
FROM compared WHERE status <> 'changed' OR differing <> ''
