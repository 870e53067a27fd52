-- Private sellers with one title under three or more ads.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC, _row_id) AS rn
        FROM clean_listings WHERE url IS NOT NULL
    ) WHERE rn = 1
),
titled AS (
    SELECT s.seller_id, l.url, trim(lower(regexp_replace(l.listing_title, '[ \t\r\n]+', ' ', 'g'))) AS title
    FROM latest l JOIN ad_sellers s USING (url) WHERE l.sold_by = 'Individual' AND s.seller_id IS NOT NULL
)
SELECT seller_id, title, count(DISTINCT url) AS ads,
       arg_min(r._load_id, CAST(r._load_id AS DECIMAL(38,6))) AS first_load,
       arg_max(r._load_id, CAST(r._load_id AS DECIMAL(38,6))) AS last_load
FROM titled JOIN vehicle_ads_raw r USING (url) WHERE title <> ''
GROUP BY seller_id, title HAVING count(DISTINCT url) >= 3
