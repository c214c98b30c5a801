-- The territory rows of the target sheet with their stripped, non-empty slots.
SELECT * REPLACE (trim(hq_code, $WS) AS hq_code, trim(brand, $WS) AS brand, trim(product_code, $WS) AS product_code),
       list_filter(list_transform([emp_id_1, emp_id_2, emp_id_3], lambda s: trim(s, $WS)), lambda s: s <> '') AS slots,
       list_filter(slots, lambda s: upper(s) <> 'VACANT') AS filled,
       coalesce(trunc(no_of_bes), 0)::BIGINT AS declared, len(slots) AS listed, len(slots) - len(filled) AS vacant,
       greatest(declared, listed) AS no_of_be
FROM target_sheet WHERE hq_code IS NOT NULL
