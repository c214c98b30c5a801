-- The gap when each line's amount is its leftmost usable amount cell.
-- uses: report_cells
WITH headers AS (
    SELECT file_name, min(row_no) AS row_no FROM report_cells
    WHERE row_no BETWEEN 1 AND 10 AND regexp_matches(lower(text), 'stockist|bill date|distributor code')
    GROUP BY file_name
),
layouts AS (
    SELECT file_name, row_no AS header_row, max(col) FILTER (stripped = 'Stockist Code') AS code_col,
           min(col) FILTER (contains(lower(text), 'bill date') OR lower(stripped) = 'date') AS date_col,
           list(col) FILTER (regexp_matches(lower(text), 'amount|value|net')) AS amount_cols
    FROM report_cells JOIN headers USING (file_name, row_no) GROUP BY ALL
),
lines AS (
    SELECT max(day) FILTER (col = date_col) - INTERVAL 3 MONTH AS fiscal_day,
           max(stripped) FILTER (col = code_col) AS code,
           coalesce(arg_min(lenient, col) FILTER (list_contains(amount_cols, col) AND number IS DISTINCT FROM 0),
                    arg_max(number, col) FILTER (number > 0)) AS amount
    FROM report_cells JOIN layouts USING (file_name)
    WHERE row_no > header_row AND NOT in_blank_row GROUP BY file_name, row_no
),
flagged AS (
    SELECT year(fiscal_day)::INT AS period_year, month(fiscal_day)::INT AS period_month, amount,
           code <> '' AND NOT EXISTS (FROM stockist_mapping WHERE trim(stockist_code, $WS) = code) AS is_gap
    FROM lines WHERE fiscal_day IS NOT NULL AND amount IS NOT NULL
)
SELECT period_year, period_month, count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(amount) FILTER (is_gap), 0)::DECIMAL(28, 2) AS gap_amount,
       coalesce(100 * sum(amount) FILTER (is_gap) / nullif(sum(amount), 0), 0) AS gap_pct
FROM flagged GROUP BY GROUPING SETS ((period_year, period_month), ())
