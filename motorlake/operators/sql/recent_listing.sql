-- Posted within the 30 days up to 2024-12-31.
SELECT _row_id, posted_on,
       CASE WHEN posted_on IS NOT NULL THEN CAST(posted_on AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' END AS is_recent_listing
FROM clean_listings
