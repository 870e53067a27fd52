-- Versions of each ad's load price: runs of successive priced loads with equal price.
WITH p AS (
    SELECT url, _load_id, CAST(_load_id AS DECIMAL(38,6)) AS n, max(price) AS price
    FROM clean_listings WHERE url IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), f AS (
    SELECT *, CASE WHEN lag(price) OVER (PARTITION BY url ORDER BY n) = price THEN 0 ELSE 1 END AS new_run FROM p
), g AS (
    SELECT *, sum(new_run) OVER (PARTITION BY url ORDER BY n ROWS UNBOUNDED PRECEDING) AS v FROM f
)
SELECT url, arg_min(_load_id, n) AS valid_from_load, arg_max(_load_id, n) AS valid_to_load, any_value(price) AS price,
       v = max(v) OVER (PARTITION BY url) AS is_current
FROM g GROUP BY url, v
