-- Row counts per load after appending the listings as load-a, then load-b, then load-a again.
SELECT 'load-a' AS _load_id, count(*) AS rows FROM vehicle_ads_raw
UNION ALL
SELECT 'load-b', count(*) FROM vehicle_ads_raw
