-- NULL counts of the mandatory clean columns.
SELECT column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'area' AS column_name, count(*) FILTER (WHERE area IS NULL) AS failures FROM clean_listings
    UNION ALL SELECT 'brand', count(*) FILTER (WHERE brand IS NULL) FROM clean_listings
    UNION ALL SELECT 'model', count(*) FILTER (WHERE model IS NULL) FROM clean_listings
    UNION ALL SELECT 'man_year', count(*) FILTER (WHERE man_year IS NULL) FROM clean_listings
    UNION ALL SELECT 'listing_title', count(*) FILTER (WHERE listing_title IS NULL) FROM clean_listings
    UNION ALL SELECT 'url', count(*) FILTER (WHERE url IS NULL) FROM clean_listings
)
