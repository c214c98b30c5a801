-- A missing stockist's own master row, else its details on the first row of its territory.
-- uses: missing_stockist_totals, refresh_stockist_mapping, cleaned_master
SELECT * EXCLUDE (master_row_no), 'stockist' AS basis, master_row_no
FROM refresh_stockist_mapping SEMI JOIN missing_stockist_totals USING (stockist_code)
UNION ALL
SELECT m.* EXCLUDE (master_row_no) REPLACE (
           s.stockist_code AS stockist_code, nullif(s.stockist_name, '') AS stockist_name,
           nullif(s.distributor_code, '') AS distributor_code, nullif(s.hq_code, '') AS hq_code,
           nullif(s.hq_name, '') AS hq_name
       ),
       if(m.master_row_no IS NULL, 'unresolved', 'hq'), m.master_row_no
FROM (FROM missing_stockist_totals ANTI JOIN refresh_stockist_mapping USING (stockist_code)) s
LEFT JOIN (FROM cleaned_master QUALIFY master_row_no = min(master_row_no) OVER (PARTITION BY hq_code)) m
    ON m.hq_code = s.hq_code
