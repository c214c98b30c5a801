-- The sales with a code, stripped, that the mapping lacks.
SELECT * REPLACE (trim(stockist_code, $WS) AS stockist_code)
FROM primary_sales s
WHERE trim(s.stockist_code, $WS) <> ''
  AND NOT EXISTS (FROM stockist_mapping m WHERE trim(m.stockist_code, $WS) = trim(s.stockist_code, $WS))
