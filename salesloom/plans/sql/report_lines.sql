-- The accepted report lines, and whether the mapping lacks their code.
-- uses: normalize_sales_reports
SELECT *, stockist_code IS NOT NULL
          AND NOT EXISTS (FROM stockist_mapping m WHERE trim(m.stockist_code, $WS) = n.stockist_code) AS is_gap
FROM normalize_sales_reports n WHERE status = 'accepted'
