-- Price reductions of an ad from its previous priced load.
SELECT url, _load_id, previous_load, previous_price, price FROM (
    SELECT url, _load_id, price,
           lag(_load_id) OVER w AS previous_load, lag(price) OVER w AS previous_price
    FROM (SELECT url, _load_id, max(price) AS price FROM clean_listings
          WHERE url IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)))
) WHERE price < previous_price
