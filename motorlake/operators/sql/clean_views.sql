-- Raw views, its typed value and whether a non-blank value failed to parse.
SELECT r._row_id, r.views, c.views AS views_int,
       (r.views IS NOT NULL AND NOT regexp_matches(CAST(r.views AS VARCHAR), '^ *$') AND c.views IS NULL) AS unparseable
FROM (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw) r
JOIN (SELECT *, row_number() OVER () AS _pos FROM clean_listings) c USING (_pos)
