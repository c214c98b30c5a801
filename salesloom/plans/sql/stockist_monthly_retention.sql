-- Each month's buyers beside those of the month before.
WITH buying AS (
    SELECT DISTINCT trim(hq_code, $WS) AS hq, trim(stockist_code, $WS) AS code,
           date_trunc('month', bill_date)::DATE AS month_start
    FROM primary_sales WHERE amount > 0 AND bill_date IS NOT NULL AND hq <> '' AND code <> ''
),
now AS (SELECT *, month_start = min(month_start) OVER (PARTITION BY hq, code) AS is_first FROM buying),
earlier AS (SELECT hq, code, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS bought_before FROM buying)
SELECT hq AS hq_code, month_start, count(is_first) AS active, count(*) FILTER (is_first) AS first_time,
       count(is_first) FILTER (bought_before) AS retained, active - first_time - retained AS returned,
       count(*) FILTER (is_first IS NULL) AS lapsed
FROM now FULL JOIN earlier USING (hq, code, month_start)
WHERE month_start <= (SELECT max(month_start) FROM buying) GROUP BY hq, month_start
