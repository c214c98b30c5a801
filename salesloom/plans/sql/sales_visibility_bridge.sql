-- Booked sales, and where their credit ends up.
-- uses: credited_lines, downline
WITH fates AS (
    SELECT *, CASE WHEN mapping_id IS NULL THEN 'unmapped'
                   WHEN be_emp_id IS NULL THEN 'ownerless'
                   WHEN be_emp_id IN (SELECT emp_id FROM downline) THEN 'visible'
                   WHEN be_emp_id IN (SELECT emp_id FROM employees) THEN 'outside_tree'
                   ELSE 'unknown_owner' END AS fate,
           row_number() OVER (PARTITION BY id) = 1 AS is_first,
           count(DISTINCT mapping_id) OVER (PARTITION BY id) AS mappings
    FROM credited_lines
)
SELECT period_year, period_month,
       coalesce(sum(amount) FILTER (is_first), 0)::DECIMAL(28, 2) AS booked,
       coalesce(sum(amount * (mappings - 1)) FILTER (is_first AND mappings > 0), 0)::DECIMAL(28, 2) AS double_counted,
       coalesce(sum(amount) FILTER (fate = 'unmapped'), 0)::DECIMAL(28, 2) AS unmapped,
       coalesce(sum(amount) FILTER (fate = 'ownerless'), 0)::DECIMAL(28, 2) AS ownerless,
       coalesce(sum(amount_sixths) FILTER (fate = 'unknown_owner'), 0) / 6 AS unknown_owner,
       coalesce(sum(amount_sixths) FILTER (fate = 'outside_tree'), 0) / 6 AS outside_tree,
       coalesce(sum(amount_sixths) FILTER (fate = 'visible'), 0) / 6 AS visible
FROM fates GROUP BY ALL
