-- Sales with their brand and canonical product.
SELECT s.*, c.canonical_brand AS brand,
       coalesce(c.canonical_product_code, s.raw_product_code) AS canonical_product_code,
       c.raw_product_code IS NOT NULL AS is_listed
FROM primary_sales s LEFT JOIN product_clubbing c ON c.raw_product_code = s.raw_product_code
