-- Everyone whom each rep reaches through common stockists.
-- uses: mapping_reps
WITH RECURSIVE serves AS (SELECT DISTINCT emp_id, trim(stockist_code, $WS) AS code FROM mapping_reps WHERE code <> ''),
reaches(emp_id, other) AS (
    SELECT emp_id, emp_id FROM serves
    UNION
    SELECT r.emp_id, b.emp_id FROM reaches r JOIN serves a ON a.emp_id = r.other JOIN serves b USING (code)
),
members AS (SELECT emp_id, min(other) AS group_id FROM reaches GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT emp_id) AS group_reps, count(DISTINCT code) AS group_stockists
    FROM members JOIN serves USING (emp_id) GROUP BY ALL
)
FROM members JOIN sizes USING (group_id)
