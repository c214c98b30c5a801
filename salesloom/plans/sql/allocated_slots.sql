-- One row per sheet row, listed slot and month, with the territory's undivided figures.
-- uses: sheet_slots, unpivot_targets
WITH reps AS (
    SELECT trim(emp_id, $WS) AS rep, nullif(trim(hq_name, $WS), '') AS hq_name, nullif(trim(state, $WS), '') AS state,
           nullif(trim(region, $WS), '') AS region
    FROM employees WHERE upper(designation) = 'BE' QUALIFY row_number() OVER (PARTITION BY rep ORDER BY emp_id) = 1
),
holders AS (
    SELECT row_no, no_of_be, s.rep AS emp_id, coalesce(r.hq_name, trim(s.hq, $WS)) AS hq_name,
           coalesce(r.state, trim(s.state, $WS)) AS state, coalesce(r.region, trim(s.region, $WS)) AS region,
           false AS is_vacancy
    FROM (SELECT *, unnest(filled) AS rep FROM sheet_slots) s LEFT JOIN reps r USING (rep)
    UNION ALL
    SELECT row_no, no_of_be, trim(manager_emp_id, $WS),
           trim(hq, $WS) || if(vacant = 1, ' (Vacant BE)', ' (Vacant BE ' || number || ')'),
           trim(state, $WS), trim(region, $WS), true
    FROM (SELECT *, unnest(range(1, vacant + 1)) AS number FROM sheet_slots)
)
SELECT emp_id, hq_code, hq_name, brand, product_code, state, region, no_of_be, month_num, month_name,
       if(month_num >= 10, 2027, 2026) AS year, val_target::DOUBLE AS val_target_total,
       unit_target::DOUBLE AS unit_target_total,
       val_target / no_of_be AS val_target_per_be, unit_target / no_of_be AS unit_target_per_be, val_target, is_vacancy
FROM holders JOIN unpivot_targets USING (row_no)
