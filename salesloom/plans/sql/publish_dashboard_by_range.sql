-- Every active employee's figures: ranges give what the closure gives.
-- uses: publish_dashboard
SELECT * FROM publish_dashboard
