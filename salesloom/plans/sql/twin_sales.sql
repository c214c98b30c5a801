-- Each sale with its upload minute and the earliest minute among its twins.
SELECT *, strftime(uploaded_at, '%Y-%m-%d %H:%M') AS minute,
       min(minute) OVER (
           PARTITION BY period_year, period_month, bill_date, distributor_code, stockist_code, stockist_name, hq_code,
           hq_name,
                        mr_emp_id, mr_name, raw_product_code, raw_product_name, quantity, amount
       ) AS first_minute,
       coalesce(first_minute < minute, false) AS is_repeated
FROM primary_sales
