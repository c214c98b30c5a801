-- The target rows of the top manager's team.
-- uses: downline
FROM targets WHERE emp_id IN (SELECT emp_id FROM downline)
