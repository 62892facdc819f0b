-- Stored futures rows (received before the cutoff) plus the batch's new keys; cutoff is the start of the latest trading day.
WITH t AS (SELECT (SELECT CAST(max(CAST(ts AS DATE)) AS TIMESTAMP) FROM futures_bars) AS cut),
stored AS (
    SELECT * FROM futures_bars WHERE received_at < (SELECT cut FROM t)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, fut_series ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coi, oi) = 1
),
batch AS (
    SELECT * FROM futures_bars WHERE received_at >= (SELECT cut FROM t)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, fut_series ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coi, oi) = 1
)
SELECT *, false AS from_batch FROM stored
UNION ALL
SELECT b.*, true FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = b.symbol AND s.ts = b.ts AND s.fut_series = b.fut_series)
