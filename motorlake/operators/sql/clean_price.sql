-- Typed price and whether a non-blank price failed to parse.
SELECT r._row_id, c.price AS price,
       (r.price IS NOT NULL AND NOT regexp_matches(r.price, '^ *$') AND c.price IS NULL) AS unparseable
FROM (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw) r
JOIN (SELECT *, row_number() OVER () AS _pos FROM clean_listings) c USING (_pos)
