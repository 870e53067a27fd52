-- Share of listings per fuel type and transmission.
SELECT fuel_type, transmission, count(*) AS listings,
       count(*)::DOUBLE / (SELECT count(*) FROM clean_listings) AS share
FROM clean_listings GROUP BY 1, 2
