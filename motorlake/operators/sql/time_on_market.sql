-- Per ad: first posting time, last load, whole days between, loads seen, price versions, current price.
WITH p AS (
    SELECT url, _load_id, CAST(_load_id AS DECIMAL(38,6)) AS n, max(price) AS price
    FROM clean_listings WHERE url IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), f AS (
    SELECT *, CASE WHEN lag(price) OVER (PARTITION BY url ORDER BY n) = price THEN 0 ELSE 1 END AS new_run,
           row_number() OVER (PARTITION BY url ORDER BY n DESC) AS back FROM p
), v AS (
    SELECT url, sum(new_run) AS price_versions, max(CASE WHEN back = 1 THEN price END) AS current_price FROM f GROUP BY url
), a AS (
    SELECT url, min(posted_on) AS first_posted_on, arg_max(_load_id, CAST(_load_id AS DECIMAL(38,6))) AS last_load,
           count(DISTINCT _load_id) AS loads
    FROM clean_listings WHERE url IS NOT NULL GROUP BY url
)
SELECT a.url, first_posted_on, last_load,
       CAST(floor((epoch_us(make_timestamp(CAST(floor(CAST(last_load AS DECIMAL(38,6))) AS BIGINT) * 1000000))
                   - epoch_us(first_posted_on)) / 86400000000) AS INTEGER) AS days_on_market,
       loads, CAST(coalesce(price_versions, 0) AS BIGINT) AS price_versions, CAST(current_price AS INTEGER) AS current_price
FROM a LEFT JOIN v USING (url)
