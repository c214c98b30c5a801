-- Each file's header row and the leftmost column for each keyword.
-- uses: report_cells
WITH headers AS (
    SELECT file_name, min(row_no) AS row_no FROM report_cells
    WHERE row_no BETWEEN 1 AND 10 AND regexp_matches(lower(text), 'stockist|bill date|billno') GROUP BY file_name
)
SELECT file_name, row_no AS header_row,
       min(col) FILTER (contains(lower(text), 'date')) AS date_col,
       min(col) FILTER (regexp_matches(lower(text), 'stockist[ _]code')) AS stockist_code_col,
       min(col) FILTER (regexp_matches(lower(text), 'stockist[ _]name')) AS stockist_name_col,
       min(col) FILTER (regexp_matches(lower(text), 'hq[ _]code')) AS hq_code_col,
       min(col) FILTER (contains(lower(text), 'hq name') OR lower(stripped) = 'hq') AS hq_name_col,
       min(col) FILTER (regexp_matches(lower(text), 'distributor[ _]code')) AS distributor_code_col,
       min(col) FILTER (regexp_matches(lower(text), 'product[ _]code')) AS raw_product_code_col,
       min(col) FILTER (regexp_matches(lower(text), 'qty|quantity')) AS quantity_col,
       min(col) FILTER (regexp_matches(lower(text), 'net amt|amount|value')) AS amount_col
FROM (SELECT DISTINCT file_name FROM report_rows)
LEFT JOIN headers USING (file_name) LEFT JOIN report_cells USING (file_name, row_no)
GROUP BY file_name, row_no
