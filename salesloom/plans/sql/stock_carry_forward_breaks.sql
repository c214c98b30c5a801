-- Item lines whose opening is not the closing of the month before.
-- uses: item_stock_statement
SELECT scope_emp_id, i.period_year, i.period_month, stockist_code, product_code, opening_units,
       p.closing_units AS prior_closing_units, opening_units - p.closing_units AS difference
FROM stock_statement_items i JOIN item_stock_statement p USING (scope_emp_id, stockist_code, product_code)
WHERE i.period_month BETWEEN 1 AND 12 AND p.period_month BETWEEN 1 AND 12
  AND i.period_year * 12 + i.period_month = p.period_year * 12 + p.period_month + 1 AND abs(difference) > 0.001
