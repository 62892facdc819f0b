-- Legacy bar baseline: mean volume of each cash bar and the 60 before it, across days.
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
    SELECT symbol, ts, volume,
           avg(volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND CURRENT ROW) AS smavolume
    FROM clean
)
SELECT symbol, ts, volume, smavolume,
       round(CASE WHEN smavolume <> 0 THEN volume / smavolume END, 4) AS volume_ratio
FROM sma
