-- Clean listings with all derived columns (as of 2024-12-31, run at 2025-01-01 UTC).
SELECT *,
       CAST(2024 - man_year AS INTEGER) AS vehicle_age_years,
       CASE WHEN price IS NOT NULL AND 2024 - man_year > 0
            THEN round(CAST(price AS DECIMAL(18,2)) / CAST(2024 - man_year AS DECIMAL(18,0)), 2)::DECIMAL(18,2) END AS price_per_year,
       CASE WHEN posted_on IS NOT NULL THEN CAST(posted_on AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' END AS is_recent_listing,
       CASE WHEN price IS NULL THEN NULL WHEN price < 1000000 THEN 'budget' WHEN price < 2500000 THEN 'mid-range'
            WHEN price < 5000000 THEN 'premium' ELSE 'luxury' END AS price_category,
       CASE WHEN km_run IS NULL THEN NULL WHEN km_run < 30000 THEN 'low' WHEN km_run < 80000 THEN 'medium'
            WHEN km_run < 150000 THEN 'high' ELSE 'very_high' END AS mileage_category,
       CAST(price AS DECIMAL(18,2)) AS price_numeric, CAST(km_run AS DECIMAL(18,2)) AS kilometers_runx_numeric,
       CAST(posted_on AS DATE) AS posted_on_date, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM clean_listings
