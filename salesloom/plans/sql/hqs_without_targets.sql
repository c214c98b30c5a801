-- Rep territories that the target sheet lacks.
WITH reps AS (
    SELECT coalesce(trim(COLUMNS(['hq_code', 'hq_name', 'state', 'region']), $WS), ''), trim(emp_id, $WS) AS rep,
           coalesce(name, '') AS name, row_number() OVER (ORDER BY rep, emp_id) AS place
    FROM employees WHERE upper(designation) = 'BE'
)
SELECT hq_code, arg_min(hq_name, place) AS hq_name, arg_min(state, place) AS state, arg_min(region, place) AS region,
       string_agg(rep, ', ' ORDER BY place) AS emp_ids, string_agg(name, ', ' ORDER BY place) AS emp_names,
       'No source target rows exist in the HQ wise target workbook for this HQ.' AS note
FROM reps WHERE NOT EXISTS (FROM target_sheet s WHERE trim(s.hq_code, $WS) = reps.hq_code) GROUP BY hq_code
