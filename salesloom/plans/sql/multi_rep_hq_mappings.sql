-- The rep slots that the mapping uses under those names.
-- uses: multi_rep_hqs
SELECT DISTINCT h.*, m.id IS NOT NULL AS mapped, be_emp_id_1, be_emp_id_2, be_emp_id_3
FROM multi_rep_hqs h LEFT JOIN stockist_mapping m ON m.hq_name = h.hq_name AND m.hq_name <> ''
