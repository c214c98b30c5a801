-- Every code that each territory code reaches through common names.
-- uses: hq_spellings
WITH RECURSIVE pairs AS (
    SELECT DISTINCT trim(hq_code, $WS) AS code,
           translate(trim(split_part(hq_name, ' (Vacant BE', 1), $WS),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM hq_spellings WHERE code <> '' AND name <> ''
),
reaches(code, other) AS (
    SELECT code, code FROM pairs
    UNION
    SELECT r.code, b.code FROM reaches r JOIN pairs a ON a.code = r.other JOIN pairs b USING (name)
),
members AS (SELECT code, min(other) AS group_id FROM reaches GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT code) AS group_codes, count(DISTINCT name) AS group_names
    FROM members JOIN pairs USING (code) GROUP BY ALL
)
SELECT code AS hq_code, group_id, group_codes, group_names FROM members JOIN sizes USING (group_id)
