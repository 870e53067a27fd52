-- Vehicle age at 2024-12-31.
SELECT _row_id, man_year, CAST(2024 - man_year AS INTEGER) AS vehicle_age_years FROM clean_listings
