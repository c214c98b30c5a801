-- The spellings that contain the search text.
-- uses: hq_spellings
FROM hq_spellings WHERE hq_name ILIKE '%mald%'
