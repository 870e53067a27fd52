-- Mileage band of each listing.
SELECT _row_id, km_run,
       CASE WHEN km_run IS NULL THEN NULL WHEN km_run < 30000 THEN 'low' WHEN km_run < 80000 THEN 'medium'
            WHEN km_run < 150000 THEN 'high' ELSE 'very_high' END AS mileage_category
FROM clean_listings
