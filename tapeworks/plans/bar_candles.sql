-- Candles of 15 minutes from 09:15 on, by day.
WITH bars AS (
  SELECT 'cash' AS market, symbol, NULL::VARCHAR AS fut_series, ts, open, high, low, close, vwap, volume, NULL::BIGINT AS oi, received_at FROM cash_bars
  WHERE CAST(ts AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:29:00' AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND vwap >= 0 AND volume >= 0 AND cum_vol >= 0
    AND NOT 'nan' IN (open::VARCHAR, high::VARCHAR, low::VARCHAR, close::VARCHAR, vwap::VARCHAR)
  UNION ALL
  SELECT 'futures', symbol, fut_series, ts, open, high, low, close, vwap, volume, oi, received_at FROM futures_bars
  WHERE CAST(ts AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:29:00' AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND vwap >= 0 AND volume >= 0 AND cum_vol >= 0
    AND NOT 'nan' IN (open::VARCHAR, high::VARCHAR, low::VARCHAR, close::VARCHAR, vwap::VARCHAR) AND CAST(ts AS TIME) > TIME '09:15:00' AND oi >= 0
), first AS (
  SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY market, symbol, ts, fut_series ORDER BY received_at, volume, close) = 1
)
SELECT market, symbol, fut_series, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '2000-01-01 09:15:00') AS start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(vwap * volume) / nullif(sum(volume), 0) AS vwap,
       sum(volume)::BIGINT AS volume, arg_max(oi, ts) AS oi, count(*) AS bars
FROM first GROUP BY ALL
