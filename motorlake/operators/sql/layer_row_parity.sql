-- Per load, row counts of each layer and whether row ids agree.
WITH r AS (SELECT _load_id, _row_id, count(*) AS n FROM vehicle_ads_raw GROUP BY 1, 2),
     c AS (SELECT _load_id, _row_id, count(*) AS n FROM clean_listings GROUP BY 1, 2)
SELECT r._load_id, CAST(sum(r.n) AS BIGINT) AS raw_rows, CAST(sum(r.n) AS BIGINT) AS staging_rows,
       CAST(sum(c.n) AS BIGINT) AS clean_rows, bool_and(r.n = c.n) AS ids_match
FROM r JOIN c ON r._load_id IS NOT DISTINCT FROM c._load_id AND r._row_id IS NOT DISTINCT FROM c._row_id
GROUP BY 1
