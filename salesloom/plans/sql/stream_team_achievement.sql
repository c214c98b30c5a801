-- The achievement of the periods that have sales, with their latest upload.
-- uses: target_achievement, team_months
SELECT emp_id, period_year, period_month, sales, target, achievement_pct, last_uploaded_at
FROM target_achievement JOIN team_months USING (emp_id, period_year, period_month)
