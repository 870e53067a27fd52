-- NULLs, blank strings and distinct values of every raw column.
SELECT 'area' AS column_name, count(*) FILTER (WHERE area IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(area, '^ *$')) AS blanks, count(DISTINCT area) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'body_typex' AS column_name, count(*) FILTER (WHERE body_typex IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(body_typex, '^ *$')) AS blanks, count(DISTINCT body_typex) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'brandx' AS column_name, count(*) FILTER (WHERE brandx IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(brandx, '^ *$')) AS blanks, count(DISTINCT brandx) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'conditionx' AS column_name, count(*) FILTER (WHERE conditionx IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(conditionx, '^ *$')) AS blanks, count(DISTINCT conditionx) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'engine_capacityx' AS column_name, count(*) FILTER (WHERE engine_capacityx IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(engine_capacityx, '^ *$')) AS blanks, count(DISTINCT engine_capacityx) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'fuel_typex' AS column_name, count(*) FILTER (WHERE fuel_typex IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(fuel_typex, '^ *$')) AS blanks, count(DISTINCT fuel_typex) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'kilometers_runx' AS column_name, count(*) FILTER (WHERE kilometers_runx IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(kilometers_runx, '^ *$')) AS blanks, count(DISTINCT kilometers_runx) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'listing_title' AS column_name, count(*) FILTER (WHERE listing_title IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(listing_title, '^ *$')) AS blanks, count(DISTINCT listing_title) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'modelx' AS column_name, count(*) FILTER (WHERE modelx IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(modelx, '^ *$')) AS blanks, count(DISTINCT modelx) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'posted_on' AS column_name, count(*) FILTER (WHERE posted_on IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(posted_on, '^ *$')) AS blanks, count(DISTINCT posted_on) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(price, '^ *$')) AS blanks, count(DISTINCT price) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'registration_yearx' AS column_name, count(*) FILTER (WHERE registration_yearx IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT registration_yearx) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'sold_by' AS column_name, count(*) FILTER (WHERE sold_by IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(sold_by, '^ *$')) AS blanks, count(DISTINCT sold_by) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'subarea' AS column_name, count(*) FILTER (WHERE subarea IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(subarea, '^ *$')) AS blanks, count(DISTINCT subarea) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'transmissionx' AS column_name, count(*) FILTER (WHERE transmissionx IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(transmissionx, '^ *$')) AS blanks, count(DISTINCT transmissionx) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(url, '^ *$')) AS blanks, count(DISTINCT url) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'views' AS column_name, count(*) FILTER (WHERE views IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT views) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'year_of_manufacturex' AS column_name, count(*) FILTER (WHERE year_of_manufacturex IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT year_of_manufacturex) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT '_load_id' AS column_name, count(*) FILTER (WHERE _load_id IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(_load_id, '^ *$')) AS blanks, count(DISTINCT _load_id) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT '_row_id' AS column_name, count(*) FILTER (WHERE _row_id IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(_row_id, '^ *$')) AS blanks, count(DISTINCT _row_id) AS distinct_values FROM vehicle_ads_raw
UNION ALL SELECT 'trim_editionx' AS column_name, count(*) FILTER (WHERE trim_editionx IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(trim_editionx, '^ *$')) AS blanks, count(DISTINCT trim_editionx) AS distinct_values FROM vehicle_ads_raw
