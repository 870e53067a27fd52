-- Typed posting time and whether a non-blank value failed to parse.
SELECT r._row_id, r.posted_on, c.posted_on AS posted_on_ts,
       (r.posted_on IS NOT NULL AND NOT regexp_matches(r.posted_on, '^ *$') AND c.posted_on IS NULL) AS unparseable
FROM (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw) r
JOIN (SELECT *, row_number() OVER () AS _pos FROM clean_listings) c USING (_pos)
