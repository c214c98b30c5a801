-- The allocated targets of vacant slots.
-- uses: allocated_slots
SELECT * EXCLUDE (val_target, is_vacancy) FROM allocated_slots WHERE is_vacancy
