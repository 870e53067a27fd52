-- Values outside the declared inclusive bounds per numeric clean column.
SELECT column_name, CAST(min_value AS BIGINT) AS min_value, CAST(max_value AS BIGINT) AS max_value, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'man_year' AS column_name, 1900 AS min_value, 2025 AS max_value,
           count(*) FILTER (WHERE man_year < 1900 OR man_year > 2025) AS failures FROM clean_listings
    UNION ALL SELECT 'reg_year', 1900, 2025, count(*) FILTER (WHERE reg_year < 1900 OR reg_year > 2025) FROM clean_listings
    UNION ALL SELECT 'km_run', 0, 1000000, count(*) FILTER (WHERE km_run < 0 OR km_run > 1000000) FROM clean_listings
    UNION ALL SELECT 'price', 0, 10000000, count(*) FILTER (WHERE price < 0 OR price > 10000000) FROM clean_listings
    UNION ALL SELECT 'views', 0, NULL, count(*) FILTER (WHERE views < 0) FROM clean_listings
    UNION ALL SELECT 'vehicle_age_years', 0, 125,
        count(*) FILTER (WHERE 2024 - man_year < 0 OR 2024 - man_year > 125) FROM clean_listings
)
