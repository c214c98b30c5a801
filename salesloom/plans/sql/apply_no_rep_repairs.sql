-- The mapping, in which each code with a proposed rep keeps only its last row, with the proposed people.
-- uses: repair_no_rep_stockists
WITH repaired AS (
    SELECT m.* REPLACE (
        r.be_emp_id_1 AS be_emp_id_1, r.be_emp_id_2 AS be_emp_id_2, r.be_emp_id_3 AS be_emp_id_3,
        r.asm_emp_id AS asm_emp_id, r.rsm_emp_id AS rsm_emp_id, r.zm_emp_id AS zm_emp_id, r.vp_emp_id AS vp_emp_id
    )
    FROM stockist_mapping m JOIN repair_no_rep_stockists r ON r.stockist_code = coalesce(trim(m.stockist_code, $WS), '')
    WHERE coalesce(r.be_emp_id_1, r.be_emp_id_2, r.be_emp_id_3) IS NOT NULL
)
FROM repaired QUALIFY id = max(id) OVER (PARTITION BY stockist_code)
UNION ALL
FROM stockist_mapping ANTI JOIN repaired USING (id)
