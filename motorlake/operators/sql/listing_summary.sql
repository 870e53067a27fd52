-- Listings per brand and condition with price measures.
SELECT brand, condition, count(*) AS listings, count(price) AS priced, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM clean_listings GROUP BY brand, condition
