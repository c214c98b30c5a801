-- Each territory's last row that lists more slots than it declares.
-- uses: sheet_slots
SELECT hq_code, arg_max(declared, row_no) AS source_no_of_be, arg_max(listed, row_no) AS effective_slots
FROM sheet_slots WHERE listed > 0 AND listed > declared GROUP BY hq_code
