-- Each team's sales by period and brand: ranges give what the closure gives.
-- uses: manager_sales
SELECT * FROM manager_sales
