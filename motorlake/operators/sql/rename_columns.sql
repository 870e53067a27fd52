-- Text attributes under their clean names.
SELECT _row_id, body_typex AS body_type, brandx AS brand, conditionx AS condition, fuel_typex AS fuel_type,
       modelx AS model, transmissionx AS transmission, trim_editionx AS trim_edition, listing_title, sold_by, subarea, url
FROM vehicle_ads_raw
