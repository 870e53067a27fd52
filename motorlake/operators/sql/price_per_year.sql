-- Price over positive vehicle age, rounded half up to 2 places.
SELECT _row_id, price, CAST(2024 - man_year AS INTEGER) AS vehicle_age_years,
       CASE WHEN price IS NOT NULL AND 2024 - man_year > 0
            THEN round(CAST(price AS DECIMAL(18,2)) / CAST(2024 - man_year AS DECIMAL(18,0)), 2)::DECIMAL(18,2) END AS price_per_year
FROM clean_listings
