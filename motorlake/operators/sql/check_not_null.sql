-- Clean rows whose model is NULL.
SELECT _load_id, _row_id FROM clean_listings WHERE model IS NULL
