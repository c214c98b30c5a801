-- Each period's rows inside and outside the fullest upload minute.
WITH stamped AS (SELECT *, strftime(uploaded_at, '%Y-%m-%d %H:%M') AS minute FROM primary_sales),
marked AS (
    SELECT *, (SELECT minute FROM stamped WHERE minute IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           AS upload_group_id
    FROM stamped
)
SELECT period_year, period_month, upload_group_id, count(*) FILTER (minute = upload_group_id) AS deleted_rows,
       count(*) - deleted_rows AS remaining_rows,
       coalesce(sum(if(minute = upload_group_id, NULL, amount)), 0)::DECIMAL(28, 2) AS remaining_amount
FROM marked GROUP BY period_year, period_month, upload_group_id
