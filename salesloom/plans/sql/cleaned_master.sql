-- Every master row, stripped, under the mapping's column names.
SELECT row_no AS master_row_no, distributor_code, distributorname AS distributor_name,
       distributorcity AS distributor_city, stockist_code, stockist_name, hq_code, hq AS hq_name,
       area_name AS area, region_name AS region, zone_name AS zone,
       be_id_1 AS be_emp_id_1, be_id_2 AS be_emp_id_2, be_id_3 AS be_emp_id_3,
       asm_emp_id, rsm_code AS rsm_emp_id, zm_code AS zm_emp_id, vp_code AS vp_emp_id
FROM (SELECT row_no, nullif(trim(COLUMNS(* EXCLUDE (row_no)), $WS), '') FROM mapping_master)
