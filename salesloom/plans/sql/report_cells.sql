-- One row per report cell, with its text read as a number, a number with commas, and a date.
WITH cells AS (
    SELECT file_name, row_no, unnest(range(1, len(cells) + 1))::INT AS col, unnest(cells).kind AS kind,
           unnest(cells).text AS text
    FROM report_rows
),
cleaned AS (SELECT *, trim(text, $WS) AS stripped, trim(replace(text, ',', ''), $WS) AS without_commas FROM cells)
SELECT *,
       if(regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(stripped AS DECIMAL(38, 18)), NULL) AS plain,
       if(regexp_full_match(without_commas, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(without_commas AS DECIMAL(38, 18)),
           NULL) AS lenient,
       if(kind = 'number', plain, NULL) AS number,
       if(regexp_full_match(text[:10], '\d{4}-\d\d?-\d\d?') AND text[:4] <> '0000', try_cast(text[:10] AS DATE), NULL)
           AS day,
       NOT bool_or(col <= 5 AND coalesce(text, '') <> '' AND number IS DISTINCT FROM 0)
           OVER (PARTITION BY file_name, row_no) AS in_blank_row
FROM cleaned
