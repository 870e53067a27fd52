-- Brand spellings that differ only in case or surrounding spaces.
WITH s AS (SELECT brandx AS spelling, count(*) AS listings,
                  lower(regexp_replace(brandx, '^ +| +$', '', 'g')) AS brand_key
           FROM vehicle_ads_raw WHERE brandx IS NOT NULL GROUP BY 1)
SELECT brand_key, spelling, listings FROM s
WHERE brand_key IN (SELECT brand_key FROM s GROUP BY 1 HAVING count(*) > 1)
