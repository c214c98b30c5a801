-- The sales register's lines of stockists without a rep, whatever their date.
-- uses: report_cells, no_rep_stockists
WITH candidates AS (
    SELECT file_name, row_no AS header_row, min(col) FILTER (contains(lower(text), 'stockist code')) AS code_col,
           min(col) FILTER (contains(lower(text), 'bill date')) AS date_col
    FROM report_cells WHERE row_no IN (3, 4) GROUP BY ALL
),
layouts AS (
    FROM candidates WHERE code_col IS NOT NULL AND date_col IS NOT NULL
    QUALIFY header_row = min(header_row) OVER (PARTITION BY file_name)
),
lines AS (
    SELECT max(day) FILTER (col = date_col) - INTERVAL 3 MONTH AS fiscal_day,
           coalesce(max(stripped) FILTER (col = code_col), '') AS stockist_code,
           max(if(coalesce(stripped, '') = '', 0, plain)) FILTER (col = 50) AS amount
    FROM report_cells JOIN layouts USING (file_name)
    WHERE row_no > header_row AND NOT in_blank_row GROUP BY file_name, row_no
)
SELECT year(fiscal_day)::INT AS period_year, month(fiscal_day)::INT AS period_month, stockist_code, amount
FROM lines SEMI JOIN no_rep_stockists USING (stockist_code) WHERE amount IS NOT NULL
