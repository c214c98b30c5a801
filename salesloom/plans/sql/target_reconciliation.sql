-- Each stored month's target inside and outside the top manager's team.
-- uses: downline
SELECT year, month_num, (sum(val_target_per_be) * 100000)::DECIMAL(28, 4) AS company_target,
       (sum(val_target_per_be) FILTER (depth IS NOT NULL) * 100000)::DECIMAL(28, 4) AS reachable_target,
       (sum(val_target_per_be) FILTER (depth IS NULL) * 100000)::DECIMAL(28, 4) AS lost_target
FROM targets LEFT JOIN downline USING (emp_id) GROUP BY ALL
