-- Raw kilometers_runx, its typed value and whether a non-blank value failed to parse.
SELECT r._row_id, r.kilometers_runx, c.km_run AS km_run,
       (r.kilometers_runx IS NOT NULL AND NOT regexp_matches(CAST(r.kilometers_runx AS VARCHAR), '^ *$') AND c.km_run IS NULL) AS unparseable
FROM (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw) r
JOIN (SELECT *, row_number() OVER () AS _pos FROM clean_listings) c USING (_pos)
