-- The allocated targets.
-- uses: allocated_slots
SELECT * EXCLUDE (val_target, is_vacancy) FROM allocated_slots
