-- Row ids stored more than once, with copies and whether all are identical.
SELECT _row_id, min(_load_id) AS _load_id, count(*) AS copies,
       count(DISTINCT md5(CAST(to_json(v) AS VARCHAR))) = 1 AS identical
FROM (SELECT _row_id, _load_id, vehicle_ads_raw AS v FROM vehicle_ads_raw)
GROUP BY _row_id HAVING count(*) > 1
