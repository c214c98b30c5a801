-- Sales rolled up along each stockist's last mapping row.
SELECT period_year,
       CASE grouping(zone, region, area, m.hq_code) WHEN 0 THEN 'hq' WHEN 1 THEN 'area' WHEN 3 THEN 'region'
           WHEN 7 THEN 'zone'
            ELSE 'all' END AS level,
       zone, region, area, m.hq_code, count(*) AS line_count, count(DISTINCT s.stockist_code) AS stockists,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM primary_sales s
LEFT JOIN (FROM stockist_mapping QUALIFY id = max(id) OVER (PARTITION BY stockist_code)) m
    ON m.stockist_code = s.stockist_code
GROUP BY period_year, ROLLUP (zone, region, area, m.hq_code)
