-- Each ad's clean row from its latest load, smallest row id within it.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY CAST(_load_id AS DECIMAL(38,6)) DESC,
                                 _row_id COLLATE "binary" ASC) AS rn
    FROM clean_listings WHERE url IS NOT NULL
) WHERE rn = 1
