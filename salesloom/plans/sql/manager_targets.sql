-- Each team's target shares summed by fiscal period.
-- uses: fiscal_targets, hierarchy_closure
SELECT root_emp_id AS emp_id, fiscal_year, month_num, coalesce(sum(val_target_per_be), 0)::DECIMAL(28, 8) AS val_target,
       coalesce(sum(unit_target_per_be), 0)::DECIMAL(28, 8) AS unit_target, count(DISTINCT t.emp_id) AS holders
FROM fiscal_targets t JOIN hierarchy_closure h ON h.emp_id = t.emp_id GROUP BY root_emp_id, fiscal_year, month_num
