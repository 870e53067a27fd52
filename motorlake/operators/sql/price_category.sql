-- Price band of each listing.
SELECT _row_id, price,
       CASE WHEN price IS NULL THEN NULL WHEN price < 1000000 THEN 'budget' WHEN price < 2500000 THEN 'mid-range'
            WHEN price < 5000000 THEN 'premium' ELSE 'luxury' END AS price_category
FROM clean_listings
