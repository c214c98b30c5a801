-- Three totals of each stored month.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month_num, hq_name ORDER BY val_target_total DESC NULLS LAST) = 1
           AS is_largest
    FROM targets
)
SELECT year, month_num, sum(val_target_total)::DECIMAL(28, 4) AS total_lakh,
       sum(val_target_per_be)::DECIMAL(28, 8) AS per_be_lakh,
       (sum(val_target_total) * 100000)::DECIMAL(28, 4) AS total_amount,
       (sum(val_target_per_be) * 100000)::DECIMAL(28, 4) AS per_be_amount,
       (sum(val_target_total) FILTER (is_largest) * 100000)::DECIMAL(28, 4) AS unique_hq_amount
FROM marked GROUP BY ALL
