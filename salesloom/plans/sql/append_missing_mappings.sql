-- The gap and the unowned sales under the old mapping, and with the proposals added to it.
-- uses: suggest_missing_mappings, stockist_owners
WITH old_rows AS (SELECT DISTINCT mapping_id, stockist_code, owner_count = 0 AS is_ownerless FROM stockist_owners),
all_rows AS (
    SELECT stockist_code, is_ownerless, unnest([false, true]) AS is_new FROM old_rows
    UNION ALL
    SELECT stockist_code, owner IS NULL, true
    FROM (SELECT stockist_code, coalesce(*COLUMNS('emp_id')) AS owner FROM suggest_missing_mappings)
),
flagged AS (
    SELECT s.*,
           NOT EXISTS (
               FROM all_rows m
               WHERE m.is_new = s.is_new
                 AND coalesce(trim(m.stockist_code, $WS), '') = coalesce(trim(s.stockist_code, $WS), '')
           ) AS is_gap,
           coalesce(
               (SELECT sum(is_ownerless::INT) FROM all_rows m
                   WHERE m.is_new = s.is_new AND m.stockist_code = s.stockist_code), 1
           )::BIGINT AS times_unowned
    FROM (SELECT *, unnest([false, true]) AS is_new FROM primary_sales) s
)
SELECT period_year, period_month,
       coalesce(sum(amount) FILTER (is_gap AND NOT is_new), 0)::DECIMAL(28, 2) AS gap_before,
       coalesce(sum(amount) FILTER (is_gap AND is_new), 0)::DECIMAL(28, 2) AS gap_after,
       coalesce(sum(amount * times_unowned) FILTER (NOT is_new), 0)::DECIMAL(28, 2) AS unowned_before,
       coalesce(sum(amount * times_unowned) FILTER (is_new), 0)::DECIMAL(28, 2) AS unowned_after
FROM flagged GROUP BY ALL
