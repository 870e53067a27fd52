-- Listing counts, priced counts and 64-bit price totals per brand and condition.
SELECT brand, condition, count(*) AS listings, count(price) AS priced, CAST(sum(price) AS BIGINT) AS total_price
FROM clean_listings GROUP BY brand, condition
