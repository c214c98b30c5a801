-- Territory names with two or more reps.
SELECT hq_name, count(*) AS rep_count, string_agg(emp_id, ', ' ORDER BY emp_id) AS rep_ids
FROM employees WHERE designation = 'BE' GROUP BY hq_name HAVING count(*) > 1
