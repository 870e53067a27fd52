-- Listings posted in the 30 days up to 2024-12-31 per area.
SELECT area, count(*) AS recent_listings, count(DISTINCT url) AS recent_ads
FROM clean_listings
WHERE CAST(posted_on AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY area
