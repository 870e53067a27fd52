-- Exact median of non-NULL prices per brand.
SELECT brand, count(price) AS priced, CAST(median(price) AS DOUBLE) AS median_price
FROM clean_listings WHERE price IS NOT NULL GROUP BY brand
