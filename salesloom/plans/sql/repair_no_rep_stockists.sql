-- The people on such a stockist's last master row, else on the first row of its territory.
-- uses: active_no_rep_stockists, cleaned_master
WITH candidates AS (
    SELECT *, (SELECT max(master_row_no) FROM cleaned_master m WHERE m.stockist_code = a.stockist_code) AS own_row,
           (SELECT min(master_row_no) FROM cleaned_master m WHERE m.hq_code = trim(a.hq_code, $WS)) AS hq_row
    FROM active_no_rep_stockists a
)
SELECT c.stockist_code, nullif(trim(c.stockist_name, $WS), '') AS stockist_name,
       nullif(trim(c.hq_code, $WS), '') AS hq_code, net_amount,
       CASE WHEN own_row IS NOT NULL THEN 'stockist' WHEN hq_row IS NOT NULL THEN 'hq' ELSE 'unresolved' END AS basis,
       master_row_no, be_emp_id_1, be_emp_id_2, be_emp_id_3, asm_emp_id, rsm_emp_id, zm_emp_id, vp_emp_id
FROM candidates c LEFT JOIN cleaned_master ON master_row_no = coalesce(own_row, hq_row)
