-- The profile of the four tables once empty text is null and the employee flags have their defaults.
WITH cells AS (
    SELECT 'employees' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (false AS is_admin, true AS active) FROM employees))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stockist_mapping', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stockist_mapping) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_clubbing', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_clubbing) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'targets', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM targets) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(nullif(text, '')) AS null_count,
       count(DISTINCT nullif(text, '')) AS distinct_count,
       if(regexp_full_match(column_name, 'id|is_admin|active|no_of_be|month_num|year|.*_target_.*'),
          NULL, max(length(nullif(text, ''))))::INT AS max_length
FROM cells GROUP BY table_name, column_name
