-- Legacy adaptive spikes: ratio above 3.82 times the mean of recent ratios.
WITH valid AS (
    SELECT *, CAST(ts AS DATE) AS trade_date
    FROM cash_bars
    WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 33300 AND 55740
      AND open > 0 AND (isfinite(open) OR isinf(open)) AND high > 0 AND (isfinite(high) OR isinf(high))
      AND low > 0 AND (isfinite(low) OR isinf(low)) AND close > 0 AND (isfinite(close) OR isinf(close))
      AND vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)) AND volume >= 0 AND cum_vol >= 0
),
clean AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol) AS rn
        FROM valid) WHERE rn = 1
),
sma AS (
    SELECT symbol, ts, CAST(volume AS HUGEINT) AS volume,
           sum(CAST(volume AS HUGEINT)) OVER w AS s_vol, count(volume) OVER w AS n_vol
    FROM clean
    WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND CURRENT ROW)
),
ratio AS (
    -- round(volume / mean volume, 4) half up, as an integer count of 1/10000.
    SELECT symbol, ts,
           CASE WHEN s_vol <> 0 THEN (volume * n_vol * 20000 + s_vol) // (2 * s_vol) END AS r4
    FROM sma
),
ema AS (
    -- round(3.82 * mean of the ratios, 4) half up, in the same integer units.
    SELECT symbol, ts, r4,
           CASE WHEN count(r4) OVER w > 0
                THEN (382 * sum(r4) OVER w * 2 + 100 * count(r4) OVER w) // (200 * count(r4) OVER w) END AS e4
    FROM ratio
    WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, CAST(r4 AS DOUBLE) / 10000 AS volume_ratio, CAST(e4 AS DOUBLE) / 10000 AS emavol_ratio,
       coalesce(r4 > e4, false) AS spike
FROM ema
