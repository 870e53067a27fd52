-- Distinct urls and listing rows per brand.
SELECT brand, count(DISTINCT url) AS ads, count(*) AS listings FROM clean_listings GROUP BY brand
