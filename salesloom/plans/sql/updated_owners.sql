-- The owners of each mapping row, once each stockist's last master row has replaced its mapping rows.
-- uses: refresh_stockist_mapping, stockist_owners
WITH updates AS (
    SELECT stockist_code, [rep FOR rep IN [be_emp_id_1, be_emp_id_2, be_emp_id_3] IF rep IS NOT NULL] AS reps,
           if(len(reps) > 0, reps, [coalesce(asm_emp_id, rsm_emp_id, zm_emp_id, vp_emp_id)]) AS people
    FROM refresh_stockist_mapping
)
SELECT stockist_code, unnest(people) AS emp_id, len(people) AS owner_count FROM updates
UNION ALL
SELECT stockist_code, emp_id, owner_count FROM stockist_owners
WHERE trim(stockist_code, $WS) NOT IN (SELECT stockist_code FROM updates)
