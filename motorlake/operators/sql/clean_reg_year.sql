-- Raw registration_yearx, its typed value and whether a non-blank value failed to parse.
SELECT r._row_id, r.registration_yearx, c.reg_year AS reg_year,
       (r.registration_yearx IS NOT NULL AND NOT regexp_matches(CAST(r.registration_yearx AS VARCHAR), '^ *$') AND c.reg_year IS NULL) AS unparseable
FROM (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw) r
JOIN (SELECT *, row_number() OVER () AS _pos FROM clean_listings) c USING (_pos)
