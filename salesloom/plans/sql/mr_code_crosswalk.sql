-- The owner of most lines under each printed rep code.
-- uses: credited_lines
WITH support AS (
    SELECT mr_emp_id, be_emp_id, count(DISTINCT id) AS lines FROM credited_lines
    WHERE be_emp_id IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY mr_emp_id) AS candidates FROM support
    QUALIFY row_number() OVER (PARTITION BY mr_emp_id ORDER BY lines DESC, be_emp_id) = 1
),
codes AS (SELECT mr_emp_id, count(*) AS line_count FROM primary_sales WHERE mr_emp_id IS NOT NULL GROUP BY ALL)
SELECT mr_emp_id, be_emp_id AS emp_id, line_count, coalesce(candidates, 0) AS candidates,
       coalesce(lines, 0) AS matched_lines, 100 * coalesce(lines, 0) / line_count AS match_pct
FROM codes LEFT JOIN best USING (mr_emp_id)
