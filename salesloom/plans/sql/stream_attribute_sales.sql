-- Streaming credits the same lines as the batch.
-- uses: attribute_sales
FROM attribute_sales
