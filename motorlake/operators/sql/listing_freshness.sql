-- Ads by brand and area, with those whose latest load is within 30 days of the newest load.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC, _row_id) AS rn
        FROM clean_listings WHERE url IS NOT NULL
    ) WHERE rn = 1
),
newest AS (SELECT max(CAST(_load_id AS DECIMAL(38,6))) AS n FROM vehicle_ads_raw)
SELECT brand, area, count(*) AS ads, count(*) FILTER (fresh) AS fresh_ads, count(*) FILTER (fresh) / count(*) AS fresh_share
FROM (SELECT brand, area, CAST(_load_id AS DECIMAL(38,6)) >= n - 30 * 86400 AS fresh FROM latest, newest)
GROUP BY brand, area
