-- Each unmapped stockist of the reports with its positive months, in lakh.
-- uses: report_lines
WITH months AS (
    SELECT stockist_code, date_trunc('month', bill_date) AS month, sum(amount)::DECIMAL(28, 2) AS net
    FROM report_lines GROUP BY ALL
),
timelines AS (
    SELECT stockist_code, string_agg(strftime(month, '%b-%y:') || round(net * 0.00001, 2) || 'L', ', ' ORDER BY month)
           AS timeline
    FROM months WHERE net > 0 GROUP BY ALL
)
SELECT stockist_code, stockist_name, hq_code, distributor_code,
       (sum(amount) OVER (PARTITION BY stockist_code))::DECIMAL(28, 2) AS total_amount,
       coalesce(timeline, '') AS timeline
FROM report_lines LEFT JOIN timelines USING (stockist_code) WHERE is_gap
QUALIFY row_number() OVER (PARTITION BY stockist_code ORDER BY file_name, row_no) = 1
