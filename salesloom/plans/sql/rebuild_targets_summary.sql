-- The counters, taken from the allocation's actual rows.
-- uses: sheet_slots, allocated_slots, hqs_without_targets
SELECT (SELECT count(*) FROM sheet_slots) AS source_rows, (SELECT count(*) FROM sheet_slots) AS generated_source_rows,
       count(*) AS output_rows, count(DISTINCT emp_id) AS unique_output_emp_ids,
       (SELECT count(*) FROM sheet_slots WHERE vacant > 0) AS vacancy_source_rows,
       count(*) FILTER (is_vacancy) AS manager_allocations,
       (SELECT count(*) FROM hqs_without_targets) AS unmapped_hq_count
FROM allocated_slots
