-- Listings per mileage category and condition with average price.
SELECT CASE WHEN km_run IS NULL THEN NULL WHEN km_run < 30000 THEN 'low' WHEN km_run < 80000 THEN 'medium'
            WHEN km_run < 150000 THEN 'high' ELSE 'very_high' END AS mileage_category,
       condition, count(*) AS listings, avg(price) AS avg_price
FROM clean_listings GROUP BY 1, 2
