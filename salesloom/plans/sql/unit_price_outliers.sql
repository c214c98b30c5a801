-- Lines more than a factor of three from their product's yearly median price.
-- uses: clubbed_sales
SELECT id AS sale_id, period_year, canonical_product_code AS product_code, amount / quantity AS unit_price,
       median(unit_price) OVER (PARTITION BY product_code, period_year) AS median_price
FROM clubbed_sales WHERE quantity > 0 AND amount > 0 AND raw_product_code IS NOT NULL AND period_year IS NOT NULL
QUALIFY round(unit_price / median_price, 12) > 3 OR round(median_price / unit_price, 12) > 3
