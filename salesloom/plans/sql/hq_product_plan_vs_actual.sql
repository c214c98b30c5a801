-- Sales minus targets per territory, product, year and month.
-- uses: clubbed_sales, fiscal_targets
WITH stacked AS (
    SELECT hq_code, canonical_product_code AS product_code, period_year AS fiscal_year, period_month AS month_num,
           quantity, amount
    FROM clubbed_sales WHERE period_year IS NOT NULL
    UNION ALL BY NAME
    SELECT hq_code, product_code, fiscal_year, month_num, unit_target_per_be,
           val_target_per_be::DECIMAL(28, 8) * 100000 AS planned
    FROM fiscal_targets
),
lines AS (
    SELECT *, coalesce(amount, 0) - coalesce(planned, 0) AS variance FROM stacked WHERE month_num BETWEEN 1 AND 12
)
SELECT hq_code, product_code, fiscal_year, coalesce(sum(quantity), 0)::DECIMAL(28, 2) AS quantity,
       coalesce(sum(unit_target_per_be), 0)::DECIMAL(28, 8) AS unit_target,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(planned), 0)::DECIMAL(28, 4) AS target,
       sum(if(month_num = 1, variance, 0))::DECIMAL(28, 4) AS april_variance,
       sum(if(month_num = 2, variance, 0))::DECIMAL(28, 4) AS may_variance,
       sum(if(month_num = 3, variance, 0))::DECIMAL(28, 4) AS june_variance,
       sum(if(month_num = 4, variance, 0))::DECIMAL(28, 4) AS july_variance,
       sum(if(month_num = 5, variance, 0))::DECIMAL(28, 4) AS aug_variance,
       sum(if(month_num = 6, variance, 0))::DECIMAL(28, 4) AS sep_variance,
       sum(if(month_num = 7, variance, 0))::DECIMAL(28, 4) AS oct_variance,
       sum(if(month_num = 8, variance, 0))::DECIMAL(28, 4) AS nov_variance,
       sum(if(month_num = 9, variance, 0))::DECIMAL(28, 4) AS dec_variance,
       sum(if(month_num = 10, variance, 0))::DECIMAL(28, 4) AS jan_variance,
       sum(if(month_num = 11, variance, 0))::DECIMAL(28, 4) AS feb_variance,
       sum(if(month_num = 12, variance, 0))::DECIMAL(28, 4) AS march_variance
FROM lines GROUP BY hq_code, product_code, fiscal_year
