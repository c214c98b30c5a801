-- Streaming the edits gives the same table as applying the log at once.
-- uses: upsert_stock_items
FROM upsert_stock_items
