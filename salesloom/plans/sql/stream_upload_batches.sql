-- The upload list without unstamped rows.
-- uses: list_upload_batches
FROM list_upload_batches WHERE upload_group_id IS NOT NULL
