-- Each stockist's last master row.
-- uses: cleaned_master
FROM cleaned_master WHERE stockist_code IS NOT NULL
QUALIFY master_row_no = max(master_row_no) OVER (PARTITION BY stockist_code)
