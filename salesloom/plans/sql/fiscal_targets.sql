-- The target rows that have a period, with their fiscal year.
SELECT *, if(month_num >= 10, year - 1, year) AS fiscal_year FROM targets
WHERE year IS NOT NULL AND month_num IS NOT NULL
