-- Row id values occurring in two or more clean rows.
SELECT _row_id AS value, count(*) AS occurrences FROM clean_listings
WHERE _row_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
