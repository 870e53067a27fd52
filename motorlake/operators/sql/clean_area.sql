-- Area text before the first pilcrow.
SELECT _row_id, area, CASE WHEN strpos(area, '¶') = 0 THEN area ELSE substr(area, 1, strpos(area, '¶') - 1) END AS area_clean
FROM vehicle_ads_raw
