-- Listings per clean area with price statistics.
SELECT area, count(*) AS listings, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM clean_listings GROUP BY area
