-- Each unmapped stockist of the reports, with its totals and first-seen details.
-- uses: report_lines
SELECT stockist_code, arg_min(coalesce(stockist_name, ''), (file_name, row_no)) AS stockist_name,
       arg_min(coalesce(COLUMNS(['distributor_code', 'hq_code', 'hq_name']), ''), (file_name, row_no)),
       count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       row_number() OVER (ORDER BY total_amount DESC, min((file_name, row_no))) AS position
FROM report_lines WHERE is_gap GROUP BY stockist_code
