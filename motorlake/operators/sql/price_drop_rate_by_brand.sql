-- Per brand of each ad's latest row: ads, ads with a price drop, their share, mean drop fraction.
WITH latest AS (
    SELECT url, brand FROM (
        SELECT url, brand, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC,
               _row_id COLLATE "binary" ASC) AS rn
        FROM clean_listings WHERE url IS NOT NULL
    ) WHERE rn = 1
), p AS (
    SELECT url, _load_id, max(price) AS price FROM clean_listings
    WHERE url IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), d AS (
    SELECT url, price, lag(price) OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6))) AS prev FROM p
), per_ad AS (
    SELECT url, count(*) AS drops, sum((prev - price)::DOUBLE / prev) AS frac_sum FROM d WHERE price < prev GROUP BY url
)
SELECT brand, count(*) AS ads, count(drops) AS ads_with_drop, count(drops)::DOUBLE / count(*) AS drop_share,
       sum(frac_sum) / sum(drops) AS avg_drop_fraction
FROM latest LEFT JOIN per_ad USING (url) GROUP BY brand
