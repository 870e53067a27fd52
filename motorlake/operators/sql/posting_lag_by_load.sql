-- Posting lag of listings per load.
SELECT _load_id, load_time, count(*) AS rows, count(posted_on) AS dated_rows,
       count(*) FILTER (WHERE lag_us > 30 * 86400000000) AS late_rows,
       count(*) FILTER (WHERE lag_us < 0) AS future_rows,
       CAST(max(floor(lag_us / 86400000000)) AS INTEGER) AS max_lag_days
FROM (SELECT *, epoch_us(load_time) - epoch_us(posted_on) AS lag_us FROM (
        SELECT *, make_timestamp(CAST(floor(CAST(_load_id AS DECIMAL(38,6))) AS BIGINT) * 1000000) AS load_time
        FROM clean_listings))
GROUP BY _load_id, load_time
