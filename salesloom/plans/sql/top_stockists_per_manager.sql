-- The ten largest stockists of each team of two or more.
-- uses: team_lines, hierarchy_closure
WITH stockists AS (
    SELECT emp_id, period_year, stockist_code, sum(amount_sixths) AS sixths FROM team_lines
    WHERE period_year IS NOT NULL AND emp_id IN (SELECT root_emp_id FROM hierarchy_closure WHERE depth > 0) GROUP BY ALL
)
SELECT emp_id, period_year, (row_number() OVER (team ORDER BY sixths DESC, stockist_code))::INT AS position,
       stockist_code,
       sixths / 6 AS amount, if(sum(sixths) OVER team > 0, 100 * sixths / sum(sixths) OVER team, NULL) AS share_pct
FROM stockists
WINDOW team AS (PARTITION BY emp_id, period_year)
QUALIFY position <= 10
