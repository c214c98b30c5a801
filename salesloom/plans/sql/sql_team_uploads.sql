-- What each listed upload credits to each team.
-- uses: sales_in_sixths, hierarchy_closure, list_upload_batches
WITH teams AS (
    SELECT root_emp_id AS emp_id, strftime(uploaded_at, '%Y-%m-%d %H:%M') AS upload_group_id, period_year, period_month,
           count(*) AS team_rows, sum(sixths) AS sixths
    FROM sales_in_sixths JOIN hierarchy_closure h ON h.emp_id = be_emp_id GROUP BY ALL
)
SELECT t.* EXCLUDE (sixths), $FROM_SIXTHS(sixths) AS team_amount, row_count AS upload_rows,
       total_amount AS upload_amount, uploaded_by
FROM teams t JOIN list_upload_batches u ON u.upload_group_id IS NOT DISTINCT FROM t.upload_group_id
    AND u.period_year IS NOT DISTINCT FROM t.period_year AND u.period_month IS NOT DISTINCT FROM t.period_month
