-- Ads seen in two or more loads.
SELECT url, count(DISTINCT _load_id) AS loads, count(*) AS sightings,
       arg_min(_load_id, CAST(_load_id AS DECIMAL(38,6))) AS first_load,
       arg_max(_load_id, CAST(_load_id AS DECIMAL(38,6))) AS last_load
FROM vehicle_ads_raw WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT _load_id) > 1
