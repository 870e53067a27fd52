-- Each seller's ads; ads without a known seller are one row.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC, _row_id) AS rn
        FROM clean_listings WHERE url IS NOT NULL
    ) WHERE rn = 1
),
ads AS (SELECT s.seller_id, l.* FROM latest l LEFT JOIN ad_sellers s USING (url)),
brands AS (
    SELECT seller_id, brand, row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, brand) AS rn
    FROM ads WHERE brand IS NOT NULL GROUP BY seller_id, brand
)
SELECT a.seller_id, count(*) AS ads, count(price) AS priced, CAST(median(price) AS DOUBLE) AS median_price,
       any_value(b.brand) AS top_brand, CAST(sum(views) AS BIGINT) AS total_views
FROM ads a LEFT JOIN brands b ON a.seller_id IS NOT DISTINCT FROM b.seller_id AND b.rn = 1
GROUP BY a.seller_id
