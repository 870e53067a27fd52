-- Listings per seller type and condition with average price and distance.
SELECT sold_by, condition, count(*) AS listings, avg(price) AS avg_price, avg(km_run) AS avg_km_run
FROM clean_listings GROUP BY sold_by, condition
