-- The different stripped rep ids of each mapping row.
SELECT DISTINCT id, stockist_code, trim(named, $WS) AS emp_id
FROM stockist_mapping UNPIVOT (named FOR slot IN (be_emp_id_1, be_emp_id_2, be_emp_id_3))
WHERE emp_id <> ''
