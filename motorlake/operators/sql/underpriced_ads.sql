-- Ads below half the median price of five or more like vehicles.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC, _row_id) AS rn
        FROM clean_listings WHERE url IS NOT NULL
    ) WHERE rn = 1
),
ads AS (SELECT * FROM latest WHERE brand IS NOT NULL AND model IS NOT NULL AND man_year IS NOT NULL AND price IS NOT NULL),
peers AS (SELECT brand, model, man_year, count(*) AS peer_ads, CAST(median(price) AS DOUBLE) AS peer_median FROM ads GROUP BY ALL)
SELECT url, brand, model, man_year, price, peer_ads, peer_median
FROM ads JOIN peers USING (brand, model, man_year) WHERE peer_ads >= 5 AND price < peer_median / 2
