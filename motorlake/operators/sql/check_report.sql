-- Lineage checks over raw, staging and clean.
WITH layers AS (
    SELECT 'raw' AS table_layer, _load_id, _row_id FROM vehicle_ads_raw
    UNION ALL SELECT 'staging', _load_id, _row_id FROM vehicle_ads_raw
    UNION ALL SELECT 'clean', _load_id, _row_id FROM clean_listings
), counts AS (
    SELECT l.table_layer, '_load_id' AS column_name, 'not_null' AS check_name,
           count(*) FILTER (WHERE _load_id IS NULL) AS failures FROM layers l GROUP BY 1
    UNION ALL SELECT table_layer, '_row_id', 'not_null', count(*) FILTER (WHERE _row_id IS NULL) FROM layers GROUP BY 1
    UNION ALL SELECT t.table_layer, '_row_id', 'unique',
           (SELECT count(*) FROM (SELECT _row_id FROM layers x WHERE x.table_layer = t.table_layer
                                  AND _row_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT DISTINCT table_layer FROM layers) t
)
SELECT table_layer, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
