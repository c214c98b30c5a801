-- The gap in the fixed layout, when each line's amount is chosen by keyword priority.
-- uses: report_cells
WITH headings AS (
    SELECT file_name, col, col = max(col) FILTER (stripped = 'Stockist Code') OVER (PARTITION BY file_name) AS is_code,
           ['net value', 'net amt', 'amount', 'value', 'net'] AS keywords,
           list_position(list_transform(keywords, lambda word: contains(lower(text), word)), true) AS priority
    FROM report_cells WHERE row_no = 3 QUALIFY bool_or(col = 6 AND stripped = 'Bill Date') OVER (PARTITION BY file_name)
),
lines AS (
    SELECT max(day) FILTER (col = 6) - INTERVAL 3 MONTH AS fiscal_day, max(stripped) FILTER (is_code) AS code,
           coalesce(arg_min(plain, (priority, col)) FILTER (priority IS NOT NULL AND number IS DISTINCT FROM 0),
                    arg_max(number, col) FILTER (number <> 0)) AS amount
    FROM report_cells LEFT JOIN headings USING (file_name, col)
    WHERE row_no > 3 AND NOT in_blank_row AND file_name IN (SELECT file_name FROM headings) GROUP BY file_name, row_no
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
