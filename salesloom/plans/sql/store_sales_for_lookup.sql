-- The credited history per stockist, territory and owner: all of it, one stockist's and one territory's.
-- uses: sales_in_sixths
WITH sums AS (
    SELECT stockist_code, hq_code, be_emp_id, count(*) AS row_count, sum(units) AS quantity, sum(sixths) AS amount,
           min(bill_date) AS first_bill_date, max(bill_date) AS last_bill_date
    FROM sales_in_sixths GROUP BY ALL
),
histories AS (SELECT * REPLACE ($FROM_SIXTHS(quantity) AS quantity, $FROM_SIXTHS(amount) AS amount) FROM sums)
SELECT 'all' AS lookup, * FROM histories
UNION ALL SELECT 'stockist', * FROM histories WHERE stockist_code = 'W0000002'
UNION ALL SELECT 'hq', * FROM histories WHERE hq_code = 'T000002'
