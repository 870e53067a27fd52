-- Twenty most viewed ads with brand and model of their latest row.
WITH top AS (
    SELECT url, max(views) AS max_views FROM clean_listings
    WHERE url IS NOT NULL AND views IS NOT NULL GROUP BY url
    ORDER BY max_views DESC, url COLLATE "binary" ASC LIMIT 20
), latest AS (
    SELECT url, brand, model FROM (
        SELECT url, brand, model, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC,
               _row_id COLLATE "binary" ASC) AS rn
        FROM clean_listings WHERE url IN (SELECT url FROM top)
    ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY max_views DESC, top.url COLLATE "binary" ASC) AS INTEGER) AS rank,
       top.url, CAST(max_views AS INTEGER) AS max_views, brand, model
FROM top LEFT JOIN latest USING (url)
