-- Every row and column of the raw listings table.
SELECT * FROM vehicle_ads_raw
