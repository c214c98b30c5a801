-- The stored targets, and those left when fiscal 2026 gives way to shares rounded half up to eight decimals.
-- uses: allocated_slots
WITH stored AS (SELECT emp_id, year - (month_num >= 10)::INT AS fiscal_year, val_target_per_be AS share FROM targets),
sides AS (
    SELECT *, false AS is_new FROM stored
    UNION ALL
    SELECT *, true FROM stored WHERE fiscal_year IS DISTINCT FROM 2026
    UNION ALL
    SELECT emp_id, 2026,
           (((abs(val_target) * 10000)::HUGEINT * 20000 + no_of_be) // (2 * no_of_be))::DECIMAL(20, 0)
               * sign(val_target) * 0.00000001,
           true
    FROM allocated_slots
)
SELECT emp_id, fiscal_year, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after,
       coalesce(sum(share) FILTER (NOT is_new), 0)::DECIMAL(28, 8) AS value_before,
       coalesce(sum(share) FILTER (is_new), 0)::DECIMAL(28, 8) AS value_after
FROM sides GROUP BY ALL
