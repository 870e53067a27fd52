-- Loads committed per UTC day with their raw rows.
SELECT CAST(timezone('UTC', g.inserted_at) AS DATE) AS day, count(*) AS loads, CAST(coalesce(sum(r.rows), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE r.rows IS NULL) AS empty_loads, max(g.inserted_at) AS last_inserted_at
FROM load_log g LEFT JOIN (SELECT _load_id, count(*) AS rows FROM vehicle_ads_raw GROUP BY 1) r
  ON r._load_id = g.load_id
GROUP BY 1
