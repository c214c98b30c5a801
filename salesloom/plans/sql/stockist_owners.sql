-- The reps of each mapping row, else its lowest manager, else nobody.
WITH slots AS (
    FROM stockist_mapping
    UNPIVOT (emp_id FOR slot IN (be_emp_id_1, be_emp_id_2, be_emp_id_3, asm_emp_id, rsm_emp_id, zm_emp_id, vp_emp_id))
),
staffed AS (SELECT id FROM slots WHERE slot LIKE 'be%' AND trim(emp_id, ' ') <> ''),
owners AS (
    SELECT id, slot, emp_id FROM slots WHERE slot LIKE 'be%' AND emp_id <> '' AND id IN (FROM staffed)
    UNION ALL
    SELECT id, slot, trim(emp_id, ' ') FROM slots WHERE trim(emp_id, ' ') <> '' AND id NOT IN (FROM staffed)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY list_position(['asm_emp_id', 'rsm_emp_id', 'zm_emp_id', 'vp_emp_id'], slot)
    ) = 1
)
SELECT id AS mapping_id, stockist_code, slot, emp_id, (count(emp_id) OVER (PARTITION BY id))::INT AS owner_count
FROM stockist_mapping LEFT JOIN owners USING (id)
