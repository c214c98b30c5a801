-- Each unmapped stockist's totals and upload stamps.
-- uses: unmapped_sales
SELECT stockist_code, first(hq_code ORDER BY id) AS hq_code, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at
FROM unmapped_sales GROUP BY stockist_code
