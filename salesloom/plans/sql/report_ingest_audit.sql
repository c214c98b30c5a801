-- Each file's rows counted by status.
-- uses: report_row_values, report_layouts
SELECT file_name,
       CASE WHEN header_row IS NULL THEN 'no_header' WHEN bool_or(status = 'accepted') THEN 'loaded'
           ELSE 'no_lines' END AS outcome,
       count(*) AS total_rows, count(*) FILTER (status = 'accepted') AS accepted_rows,
       count(*) FILTER (status = 'blank') AS blank_rows,
       count(*) FILTER (status = 'bad_date') AS bad_date_rows, count(*) FILTER (status = 'no_amount') AS no_amount_rows,
       count(*) FILTER (status = 'accepted' AND stated IS NULL) AS fallback_rows,
       coalesce(sum(amount) FILTER (status = 'accepted'), 0)::DECIMAL(28, 2) AS total_amount,
       min(bill_date) FILTER (status = 'accepted') AS first_bill_date,
       max(bill_date) FILTER (status = 'accepted') AS last_bill_date
FROM report_rows JOIN report_layouts USING (file_name) LEFT JOIN report_row_values USING (file_name, row_no)
GROUP BY file_name, header_row
