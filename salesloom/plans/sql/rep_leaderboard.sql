-- Reps ranked by their own achievement, which is rounded in whole-number arithmetic.
-- uses: credited_lines, fiscal_targets
WITH planned AS (
    SELECT emp_id, fiscal_year AS period_year, month_num AS period_month,
           (sum(val_target_per_be) * 100000)::DECIMAL(28, 4) AS target
    FROM fiscal_targets GROUP BY ALL
),
sold AS (
    SELECT be_emp_id AS emp_id, period_year, period_month, sum(amount_sixths) AS sixths FROM credited_lines GROUP BY ALL
),
scored AS (
    SELECT emp_id, period_year, period_month, region, coalesce(sixths, 0) / 6 AS sales, target,
           (coalesce(sixths, 0) * 100)::HUGEINT * 1000000 AS above, (target * 10000)::HUGEINT * 6 AS below,
           ((sign(above) * ((2 * abs(above) + below) // (2 * below)))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)
               AS achievement_pct
    FROM planned JOIN employees USING (emp_id) LEFT JOIN sold USING (emp_id, period_year, period_month)
    WHERE upper(designation) = 'BE' AND target > 0
)
SELECT * EXCLUDE (above, below),
       rank() OVER (PARTITION BY period_year, period_month ORDER BY achievement_pct DESC) AS national_rank,
       rank() OVER (PARTITION BY period_year, period_month, region ORDER BY achievement_pct DESC) AS region_rank
FROM scored
