-- Listings per brand and posting month with average price.
SELECT brand, CAST(date_trunc('month', posted_on) AS DATE) AS month, count(*) AS listings, avg(price) AS avg_price
FROM clean_listings GROUP BY 1, 2
