-- Raw values that a typed clean rule cannot parse, one row per row and column.
WITH r AS (SELECT *, row_number() OVER () AS _pos FROM vehicle_ads_raw),
     c AS (SELECT *, row_number() OVER () AS _pos FROM clean_listings)
SELECT r._load_id, r._row_id, 'engine_capacityx' AS column_name, CAST(r.engine_capacityx AS VARCHAR) AS raw_value
FROM r JOIN c USING (_pos) WHERE (r.engine_capacityx IS NOT NULL AND NOT regexp_matches(r.engine_capacityx, '^ *$') AND c.engine_capacity IS NULL)
UNION ALL
SELECT r._load_id, r._row_id, 'kilometers_runx' AS column_name, CAST(r.kilometers_runx AS VARCHAR) AS raw_value
FROM r JOIN c USING (_pos) WHERE (r.kilometers_runx IS NOT NULL AND NOT regexp_matches(r.kilometers_runx, '^ *$') AND c.km_run IS NULL)
UNION ALL
SELECT r._load_id, r._row_id, 'posted_on' AS column_name, CAST(r.posted_on AS VARCHAR) AS raw_value
FROM r JOIN c USING (_pos) WHERE (r.posted_on IS NOT NULL AND NOT regexp_matches(r.posted_on, '^ *$') AND c.posted_on IS NULL)
UNION ALL
SELECT r._load_id, r._row_id, 'price' AS column_name, CAST(r.price AS VARCHAR) AS raw_value
FROM r JOIN c USING (_pos) WHERE (r.price IS NOT NULL AND NOT regexp_matches(r.price, '^ *$') AND c.price IS NULL)
UNION ALL
SELECT r._load_id, r._row_id, 'registration_yearx' AS column_name, CAST(r.registration_yearx AS VARCHAR) AS raw_value
FROM r JOIN c USING (_pos) WHERE (r.registration_yearx IS NOT NULL AND c.reg_year IS NULL)
UNION ALL
SELECT r._load_id, r._row_id, 'views' AS column_name, CAST(r.views AS VARCHAR) AS raw_value
FROM r JOIN c USING (_pos) WHERE (r.views IS NOT NULL AND c.views IS NULL)
UNION ALL
SELECT r._load_id, r._row_id, 'year_of_manufacturex' AS column_name, CAST(r.year_of_manufacturex AS VARCHAR) AS raw_value
FROM r JOIN c USING (_pos) WHERE (r.year_of_manufacturex IS NOT NULL AND c.man_year IS NULL)
