-- Credit under the stored mapping and under the cleaned master.
-- uses: credited_lines, refresh_stockist_mapping
WITH remapped AS (
    SELECT s.*, list_filter([be_emp_id_1, be_emp_id_2, be_emp_id_3], lambda rep: rep IS NOT NULL) AS reps,
           if(len(reps) > 0, reps, [coalesce(asm_emp_id, rsm_emp_id, zm_emp_id, vp_emp_id)]) AS owners
    FROM primary_sales s LEFT JOIN refresh_stockist_mapping m ON m.stockist_code = s.stockist_code
),
both_sides AS (
    SELECT be_emp_id, period_year, stockist_code, amount_sixths, false AS is_new FROM credited_lines
    UNION ALL
    SELECT unnest(owners), period_year, stockist_code, coalesce(amount, 0) * (6 // len(owners)), true FROM remapped
),
stockists AS (
    SELECT be_emp_id, period_year, stockist_code, sum(amount_sixths) FILTER (NOT is_new) AS earlier,
           sum(amount_sixths) FILTER (is_new) AS later, bool_and(is_new) AS gained, bool_and(NOT is_new) AS lost
    FROM both_sides GROUP BY ALL
)
SELECT be_emp_id, period_year, coalesce(sum(earlier), 0) / 6 AS amount_before,
       coalesce(sum(later), 0) / 6 AS amount_after,
       count(stockist_code) FILTER (gained) AS stockists_gained, count(stockist_code) FILTER (lost) AS stockists_lost
FROM stockists GROUP BY ALL
