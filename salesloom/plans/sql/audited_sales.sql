-- The sales of real months that do not net to 0, with their stripped code and whether it is mapped.
SELECT period_year, period_month, coalesce(trim(stockist_code, $WS), '') AS code, coalesce(amount, 0) AS amount,
       code IN (SELECT coalesce(trim(m.stockist_code, $WS), '') FROM stockist_mapping m) AS is_mapped
FROM primary_sales WHERE period_year IS NOT NULL AND period_month BETWEEN 1 AND 12
QUALIFY sum(primary_sales.amount) OVER (PARTITION BY period_year, period_month) <> 0
