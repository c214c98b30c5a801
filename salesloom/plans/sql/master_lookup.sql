-- The last master row of each unmapped stockist.
-- uses: unmapped_sales, refresh_stockist_mapping
SELECT *, master_row_no IS NOT NULL AS found
FROM (SELECT DISTINCT stockist_code FROM unmapped_sales) LEFT JOIN refresh_stockist_mapping USING (stockist_code)
