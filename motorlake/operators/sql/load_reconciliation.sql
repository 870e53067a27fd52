-- Raw rows per load against the load log.
SELECT coalesce(r.load_id, g.load_id) AS load_id, coalesce(r.raw_rows, 0) AS raw_rows,
       coalesce(r.distinct_row_ids, 0) AS distinct_row_ids, g.load_id IS NOT NULL AS in_log,
       g.inserted_at, g.status
FROM (SELECT _load_id AS load_id, count(*) AS raw_rows, count(DISTINCT _row_id) AS distinct_row_ids
      FROM vehicle_ads_raw GROUP BY 1) r
FULL OUTER JOIN load_log g ON r.load_id = g.load_id
