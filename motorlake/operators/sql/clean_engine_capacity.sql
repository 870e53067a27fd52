-- Raw engine_capacityx, its typed value and whether a non-blank value failed to parse.
SELECT r._row_id, r.engine_capacityx, c.engine_capacity AS engine_capacity,
       (r.engine_capacityx IS NOT NULL AND NOT regexp_matches(CAST(r.engine_capacityx AS VARCHAR), '^ *$') AND c.engine_capacity IS NULL) AS unparseable
FROM (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw) r
JOIN (SELECT *, row_number() OVER () AS _pos FROM clean_listings) c USING (_pos)
