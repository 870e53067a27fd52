-- Decimal price and mileage, posting date and processing time.
SELECT _row_id, CAST(price AS DECIMAL(18,2)) AS price_numeric, CAST(km_run AS DECIMAL(18,2)) AS kilometers_runx_numeric,
       CAST(posted_on AS DATE) AS posted_on_date, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM clean_listings
