-- Each year's net buyers in descending order, with their cumulative share.
WITH buyers AS (
    SELECT period_year, trim(stockist_code, $WS) AS code, sum(amount)::DECIMAL(28, 2) AS net FROM primary_sales
    WHERE code <> '' AND period_year IS NOT NULL GROUP BY ALL HAVING net > 0
),
ranked AS (
    SELECT *, row_number() OVER descending AS position, sum(net) OVER descending AS so_far,
           sum(net) OVER (PARTITION BY period_year) AS whole
    FROM buyers WINDOW descending AS (PARTITION BY period_year ORDER BY net DESC, code)
)
SELECT period_year, code AS stockist_code, net AS amount, position, 100 * so_far / whole AS cumulative_pct,
       CASE WHEN so_far - net < whole * 0.8 THEN 'A' WHEN so_far - net < whole * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
