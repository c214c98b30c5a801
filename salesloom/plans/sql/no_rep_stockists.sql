-- Codes with a mapping row whose rep slots are all blank.
WITH marked AS (
    SELECT *, coalesce(trim(stockist_code, $WS), '') AS code,
           coalesce(trim(be_emp_id_1, $WS), '') = '' AND coalesce(trim(be_emp_id_2, $WS), '') = ''
               AND coalesce(trim(be_emp_id_3, $WS), '') = '' AS no_rep
    FROM stockist_mapping
),
codes AS (
    SELECT code, max(id) FILTER (no_rep) AS id, count(*) FILTER (no_rep) AS no_rep_rows,
           count(*) FILTER (NOT no_rep) AS staffed_rows
    FROM marked GROUP BY code
)
SELECT code AS stockist_code, id AS mapping_id, stockist_name, hq_code, no_rep_rows, staffed_rows
FROM codes JOIN stockist_mapping USING (id)
