-- The shares of each territory's value target.
-- uses: sheet_slots, unpivot_targets
SELECT m.hq_code, month_num, sum(val_target)::DECIMAL(28, 4) AS sheet_value,
       sum(if(no_of_be = 0, 0, val_target * len(filled) / no_of_be)) AS to_reps,
       sum(if(no_of_be = 0, 0, val_target * vacant / no_of_be)) AS to_managers,
       sum(if(no_of_be = 0, val_target, val_target * (no_of_be - listed) / no_of_be)) AS unallocated
FROM unpivot_targets m JOIN sheet_slots USING (row_no) GROUP BY ALL
