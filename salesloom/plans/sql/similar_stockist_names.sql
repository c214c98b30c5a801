-- The pairs of stockists in one territory whose reduced names are at most two edits apart.
-- uses: refresh_stockist_mapping
WITH stockists AS (
    SELECT hq_code, stockist_code, upper(regexp_replace(stockist_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM refresh_stockist_mapping WHERE name <> ''
)
SELECT hq_code, a.stockist_code AS code_a, b.stockist_code AS code_b, levenshtein(a.name, b.name)::INT AS distance
FROM stockists a JOIN stockists b USING (hq_code)
WHERE a.stockist_code < b.stockist_code AND distance <= 2
