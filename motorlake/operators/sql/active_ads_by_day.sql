-- Ads on the market on each day from their first to their last load.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC, _row_id) AS rn
        FROM clean_listings WHERE url IS NOT NULL
    ) WHERE rn = 1
),
spans AS (
    SELECT url, min(d) AS a, max(d) AS b
    FROM (SELECT url, CAST(make_timestamp(CAST(floor(CAST(_load_id AS DECIMAL(38,6))) AS BIGINT) * 1000000) AS DATE) AS d FROM vehicle_ads_raw)
    WHERE url IS NOT NULL GROUP BY url
)
SELECT day, brand, count(*) AS active_ads, count(*) FILTER (day = a) AS first_seen, count(*) FILTER (day = b) AS last_seen
FROM (
    SELECT brand, a, b, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM latest JOIN spans USING (url)
)
GROUP BY day, brand
