-- Accepted rows as typed lines, and the others with their status alone.
-- uses: report_row_values
SELECT file_name, row_no, status, bill_date, (year(bill_date) - (month(bill_date) < 4)::INT)::INT AS period_year,
       ((month(bill_date) + 8) % 12 + 1)::INT AS period_month, distributor_code, stockist_code, stockist_name, hq_code,
       hq_name, raw_product_code, round(quantity, 2)::DECIMAL(18, 2) AS quantity, amount
FROM report_row_values WHERE status = 'accepted'
UNION ALL BY NAME
SELECT file_name, row_no, status FROM report_row_values WHERE status <> 'accepted'
