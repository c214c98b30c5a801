-- Each team's target by fiscal period: ranges give what the closure gives.
-- uses: manager_targets
SELECT * FROM manager_targets
