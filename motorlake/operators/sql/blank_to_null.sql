-- Blank text as NULL in the four free-text numeric and date columns.
SELECT _row_id,
       CASE WHEN NOT regexp_matches(engine_capacityx, '^ *$') THEN engine_capacityx END AS engine_capacityx,
       CASE WHEN NOT regexp_matches(kilometers_runx, '^ *$') THEN kilometers_runx END AS kilometers_runx,
       CASE WHEN NOT regexp_matches(posted_on, '^ *$') THEN posted_on END AS posted_on,
       CASE WHEN NOT regexp_matches(price, '^ *$') THEN price END AS price
FROM vehicle_ads_raw
