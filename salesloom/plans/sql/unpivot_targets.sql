-- Twelve rows for each territory row of the target sheet.
-- uses: sheet_slots
SELECT row_no, hq_code, brand, product_code, month::INT AS month_num,
       ['APRIL', 'MAY', 'JUNE', 'JULY', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC', 'JAN', 'FEB', 'MARCH'][month] AS month_name,
       coalesce(amounts[month], 0) AS val_target, coalesce(units[month], 0) AS unit_target
FROM (
    SELECT *, list_value(*COLUMNS('_val_tgt')) AS amounts, list_value(*COLUMNS('_unit_tgt')) AS units,
           unnest(range(1, 13)) AS month
    FROM sheet_slots
)
