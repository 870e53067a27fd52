SELECT concat_ws(',', CASE WHEN grouping(area) = 0 THEN 'area' END, CASE WHEN grouping(brand) = 0 THEN 'brand' END,
                 CASE WHEN grouping(condition) = 0 THEN 'condition' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS filters,
       area, brand, condition, month, count(*) AS listings, count(DISTINCT url) AS ads, count(price) AS priced, avg(price) AS avg_price
FROM (SELECT *, CAST(date_trunc('month', posted_on) AS DATE) AS month FROM clean_listings)
GROUP BY CUBE (area, brand, condition, month)
