-- What each row below a header holds, and its status.
-- uses: report_cells, report_layouts
WITH picked AS (
    SELECT file_name, row_no, coalesce(bool_or(in_blank_row), true) AS is_blank,
           max(day) FILTER (col = date_col) AS bill_date,
           max(nullif(stripped, '')) FILTER (col = distributor_code_col) AS distributor_code,
           max(nullif(stripped, '')) FILTER (col = stockist_code_col) AS stockist_code,
           max(nullif(stripped, '')) FILTER (col = stockist_name_col) AS stockist_name,
           max(nullif(stripped, '')) FILTER (col = hq_code_col) AS hq_code,
           max(nullif(stripped, '')) FILTER (col = hq_name_col) AS hq_name,
           max(nullif(stripped, '')) FILTER (col = raw_product_code_col) AS raw_product_code,
           max(lenient) FILTER (col = quantity_col) AS quantity,
           max(lenient) FILTER (col = amount_col) AS stated, arg_max(number, col) FILTER (number <> 0) AS guessed
    FROM report_rows JOIN report_layouts USING (file_name) LEFT JOIN report_cells USING (file_name, row_no)
    WHERE row_no > header_row GROUP BY file_name, row_no
)
SELECT *, round(coalesce(stated, guessed), 2)::DECIMAL(18, 2) AS amount,
       CASE WHEN is_blank THEN 'blank' WHEN bill_date IS NULL THEN 'bad_date' WHEN amount IS NULL THEN 'no_amount'
            ELSE 'accepted' END AS status
FROM picked
