-- The first five different staffing patterns of each territory.
WITH patterns AS (
    SELECT coalesce(trim(COLUMNS(['hq_code', 'be_id_1', 'be_id_2', 'be_id_3', 'asm_emp_id', 'rsm_code']), $WS), ''),
           count(*) AS row_count
    FROM mapping_master GROUP BY ALL
)
SELECT hq_code, (row_number() OVER (hq ORDER BY be_id_1, be_id_2, be_id_3, asm_emp_id, rsm_code))::INT AS position,
       be_id_1, be_id_2, be_id_3, asm_emp_id, rsm_code, row_count, count(*) OVER hq AS pattern_count
FROM patterns WHERE hq_code <> ''
WINDOW hq AS (PARTITION BY hq_code)
QUALIFY position <= 5
