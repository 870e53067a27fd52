-- Listings and average price per vehicle age at 2024-12-31.
SELECT CAST(2024 - man_year AS INTEGER) AS vehicle_age_years, count(*) AS listings, avg(price) AS avg_price
FROM clean_listings GROUP BY 1
