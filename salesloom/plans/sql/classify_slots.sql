-- The staffing of each target row.
-- uses: sheet_slots
SELECT row_no, hq_code, declared, listed, vacant, no_of_be, coalesce(array_to_string(filled, ', '), '') AS emp_ids
FROM sheet_slots
