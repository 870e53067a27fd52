-- Clean listings in DuckDB SQL over a view named vehicle_ads_raw, with
-- unparseable values as NULL.  Same rules as the Spark clean model.
SELECT
    CASE WHEN strpos(area, '¶') = 0 THEN area ELSE substr(area, 1, strpos(area, '¶') - 1) END AS area,
    body_typex AS body_type,
    brandx AS brand,
    conditionx AS condition,
    CASE WHEN regexp_matches(replace(replace(engine_capacityx, ' cc', ''), ',', ''), '^ *[+-]?[0-9]+ *$')
              AND NOT regexp_matches(engine_capacityx, '^ *$')
         THEN TRY_CAST(trim(replace(replace(engine_capacityx, ' cc', ''), ',', '')) AS INTEGER) END AS engine_capacity,
    fuel_typex AS fuel_type,
    CASE WHEN regexp_matches(replace(replace(kilometers_runx, ',', ''), ' km', ''), '^ *[+-]?[0-9]+ *$')
              AND NOT regexp_matches(kilometers_runx, '^ *$')
         THEN TRY_CAST(trim(replace(replace(kilometers_runx, ',', ''), ' km', '')) AS INTEGER) END AS km_run,
    listing_title,
    modelx AS model,
    posted_ts AS posted_on,
    CASE WHEN regexp_matches(replace(replace(price, ',', ''), 'Tk ', ''), '^ *[+-]?[0-9]+ *$')
              AND NOT regexp_matches(price, '^ *$')
         THEN TRY_CAST(trim(replace(replace(price, ',', ''), 'Tk ', '')) AS INTEGER) END AS price,
    CASE WHEN NOT isnan(registration_yearx) AND NOT isinf(registration_yearx)
              AND registration_yearx = floor(registration_yearx)
              AND registration_yearx BETWEEN -2147483648 AND 2147483647
         THEN CAST(registration_yearx AS INTEGER) END AS reg_year,
    sold_by,
    subarea,
    transmissionx AS transmission,
    url,
    CASE WHEN NOT isnan(views) AND NOT isinf(views) AND views = floor(views)
              AND views BETWEEN -2147483648 AND 2147483647
         THEN CAST(views AS INTEGER) END AS views,
    CASE WHEN year_of_manufacturex BETWEEN -2147483648 AND 2147483647
         THEN CAST(year_of_manufacturex AS INTEGER) END AS man_year,
    trim_editionx AS trim_edition,
    _load_id,
    _row_id
FROM (
    SELECT *,
        CASE WHEN d IS NOT NULL AND coalesce(h, 0) <= 23 AND coalesce(mi, 0) <= 59
             THEN d + to_hours(coalesce(h, 0)) + to_minutes(coalesce(mi, 0)) END AS posted_ts
    FROM (
        SELECT *,
            TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(g[3] AS INTEGER), TRY_CAST(g[2] AS INTEGER), TRY_CAST(g[1] AS INTEGER)) AS DATE)::TIMESTAMP AS d,
            TRY_CAST(nullif(g[4], '') AS INTEGER) AS h,
            TRY_CAST(nullif(g[5], '') AS INTEGER) AS mi
        FROM (
            SELECT *,
                [regexp_extract(t, pat, 1), regexp_extract(t, pat, 2), regexp_extract(t, pat, 3),
                 regexp_extract(t, pat, 4), regexp_extract(t, pat, 5)] AS g
            FROM (
                SELECT *,
                    CASE WHEN regexp_matches(regexp_replace(posted_on, '^ +| +$', '', 'g'), pat)
                         THEN regexp_replace(posted_on, '^ +| +$', '', 'g') END AS t
                FROM (
                    SELECT *,
                        '^([0-9]{1,2})[-/.: ]+([0-9]{1,2})[-/.: ]+([0-9]{4})(?:[-/.: ]+([0-9]{1,2})[-/.: ]+([0-9]{1,2})(?:[-/.: ]+([0-9]{1,2}))?)?$' AS pat
                    FROM vehicle_ads_raw
                )
            )
        )
    )
)
