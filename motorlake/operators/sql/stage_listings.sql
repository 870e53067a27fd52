-- The 21 raw columns in staging order.
SELECT area, body_typex, brandx, conditionx, engine_capacityx, fuel_typex, kilometers_runx, listing_title, modelx,
       posted_on, price, registration_yearx, sold_by, subarea, transmissionx, url, views, year_of_manufacturex,
       _load_id, _row_id, trim_editionx
FROM vehicle_ads_raw
