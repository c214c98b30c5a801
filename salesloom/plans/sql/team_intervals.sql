-- Everyone numbered by the path down from their head, with the span and the totals of their team.
-- uses: hierarchy_closure, sales_in_sixths
WITH RECURSIVE heads AS (
    -- Of those above a head, themselves included, all are also below, and none has a smaller id.
    SELECT up.emp_id FROM hierarchy_closure up
    LEFT JOIN hierarchy_closure down ON down.root_emp_id = up.emp_id AND down.emp_id = up.root_emp_id
    GROUP BY up.emp_id HAVING count(down.emp_id) = count(*) AND min(up.root_emp_id) = up.emp_id
),
paths(emp_id, path) AS (
    SELECT emp_id, [emp_id] FROM heads
    UNION ALL
    SELECT e.emp_id, list_append(path, e.emp_id)
    FROM paths p JOIN employees e ON e.manager_emp_id = p.emp_id AND e.emp_id <> path[1]
),
listed AS (
    SELECT emp_id, path[1] AS head_emp_id, (len(path) - 1)::INT AS depth, row_number() OVER (ORDER BY path) AS position
    FROM paths
),
sold AS (SELECT be_emp_id AS emp_id, sum(sixths) AS sixths FROM sales_in_sixths GROUP BY ALL),
planned AS (SELECT emp_id, sum(val_target_per_be) AS lakh FROM targets GROUP BY ALL),
teams AS (
    SELECT root_emp_id, min(position) AS team_first, max(position) AS team_last,
           sum(sixths) AS sixths, sum(lakh) AS lakh
    FROM hierarchy_closure JOIN listed USING (emp_id) LEFT JOIN sold USING (emp_id) LEFT JOIN planned USING (emp_id)
    GROUP BY root_emp_id
)
SELECT listed.*, team_first, team_last, $FROM_SIXTHS(sixths) AS team_sales,
       (coalesce(lakh, 0) * 100000)::DECIMAL(28, 4) AS team_target
FROM listed JOIN teams ON root_emp_id = emp_id
