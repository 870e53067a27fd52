-- Listings per UTC posting date with average price.
SELECT CAST(posted_on AS DATE) AS day, count(*) AS listings, avg(price) AS avg_price
FROM clean_listings GROUP BY 1
