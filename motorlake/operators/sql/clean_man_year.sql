-- Raw year_of_manufacturex, its typed value and whether a non-blank value failed to parse.
SELECT r._row_id, r.year_of_manufacturex, c.man_year AS man_year,
       (r.year_of_manufacturex IS NOT NULL AND NOT regexp_matches(CAST(r.year_of_manufacturex AS VARCHAR), '^ *$') AND c.man_year IS NULL) AS unparseable
FROM (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw) r
JOIN (SELECT *, row_number() OVER () AS _pos FROM clean_listings) c USING (_pos)
