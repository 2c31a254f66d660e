-- Records landed more than 24 hours after the earliest landing of any greater seq.
WITH d AS (SELECT DISTINCT ON (seq) seq, id, type, landed_at FROM datastore_records WHERE TRUE ORDER BY seq),
m AS (SELECT *, min(landed_at) OVER (ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d)
SELECT seq, id, type, landed_at, CAST(floor((epoch_us(landed_at) - epoch_us(m)) / 1000000) AS BIGINT) AS lag_seconds
FROM m WHERE m IS NOT NULL AND landed_at > m + INTERVAL 24 HOURS
