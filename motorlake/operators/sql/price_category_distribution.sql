-- Share of listings per price category.
SELECT CASE WHEN price IS NULL THEN NULL WHEN price < 1000000 THEN 'budget' WHEN price < 2500000 THEN 'mid-range'
            WHEN price < 5000000 THEN 'premium' ELSE 'luxury' END AS price_category,
       count(*) AS listings, count(*)::DOUBLE / (SELECT count(*) FROM clean_listings) AS share
FROM clean_listings GROUP BY 1
