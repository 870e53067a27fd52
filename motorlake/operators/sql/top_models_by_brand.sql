-- Five models with most listings per brand, ties by model.
SELECT brand, CAST(rank AS INTEGER) AS rank, model, listings FROM (
    SELECT brand, model, listings,
           row_number() OVER (PARTITION BY brand ORDER BY listings DESC, model COLLATE "binary" ASC) AS rank
    FROM (SELECT brand, model, count(*) AS listings FROM clean_listings
          WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5
