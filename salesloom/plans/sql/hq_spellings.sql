-- The territory codes and names of the three tables that carry them.
SELECT 'targets' AS source, hq_code, hq_name FROM targets
UNION SELECT 'employees', hq_code, hq_name FROM employees
UNION SELECT 'stockist_mapping', hq_code, hq_name FROM stockist_mapping
