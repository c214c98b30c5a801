-- Each item line with the sales credited to its scope's team for that stockist and product.
-- uses: team_lines
WITH bought AS (
    SELECT emp_id AS scope_emp_id, period_year, period_month, stockist_code, canonical_product_code AS product_code,
           sum(quantity_sixths) AS units, sum(amount_sixths) AS worth
    FROM team_lines GROUP BY ALL
),
lines AS (
    SELECT *, coalesce(sale_rate::DOUBLE, worth / nullif(units, 0)) AS rate, coalesce(secondary_units, 0) AS sold_on,
           6 * coalesce(opening_units, 0) + coalesce(units, 0) AS held
    FROM stock_statement_items
    LEFT JOIN bought USING (scope_emp_id, period_year, period_month, stockist_code, product_code)
)
SELECT scope_emp_id, period_year, period_month, stockist_code, product_code, coalesce(units, 0) / 6 AS primary_units,
       coalesce(worth, 0) / 6 AS primary_value, rate AS sale_rate, held / 6 AS total_units,
       sold_on * rate AS secondary_value,
       (held - 6 * sold_on) / 6 AS closing_units, closing_units * rate AS closing_value
FROM lines
