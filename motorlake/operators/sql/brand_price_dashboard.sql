-- Listings per brand with count, range and 64-bit total of prices.
SELECT brand, count(*) AS listings, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price, CAST(sum(price) AS BIGINT) AS total_price
FROM clean_listings GROUP BY brand
