-- Stockists without a rep whose lines net above 0.
-- uses: no_rep_lines, no_rep_stockists
SELECT stockist_code, stockist_name, hq_code, sum(amount)::DECIMAL(28, 2) AS net_amount
FROM no_rep_lines JOIN no_rep_stockists USING (stockist_code) GROUP BY ALL HAVING sum(amount) > 0
