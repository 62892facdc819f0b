-- Returns after spikes on narrow bars, by zone, to the close of the day and of later days.
WITH bars AS (
  SELECT *, ts::DATE AS day FROM cash_bars
  WHERE CAST(ts AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:29:00' AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND vwap >= 0 AND volume >= 0 AND cum_vol >= 0
    AND NOT 'nan' IN (open::VARCHAR, high::VARCHAR, low::VARCHAR, close::VARCHAR, vwap::VARCHAR)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, volume, close) = 1
), daily AS (
  SELECT symbol, day, sum(CASE WHEN volume > 0 THEN volume END) AS day_volume, min(low) AS l, max(high) AS h, arg_max(close, ts) AS last FROM bars GROUP BY ALL
), based AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day) AS i,
         avg(day_volume) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 61 PRECEDING AND 2 PRECEDING) AS baseline
  FROM daily
), events AS (
  SELECT symbol, i, b.close, CASE WHEN b.close < l + 0.3 * (h - l) THEN 'l' WHEN b.close > l + 0.7 * (h - l) THEN 'h' ELSE 'm' END AS zone
  FROM bars b JOIN based USING (symbol, day) WHERE volume > baseline * 0.01648 AND (high - low) / (high + low) * 100 < 0.1
)
SELECT zone, n AS days_after, count(*) AS events, avg(d.last / e.close - 1) AS mean_return, count_if(d.last / e.close - 1 > 0) AS rises
FROM events e CROSS JOIN (VALUES (0), (1), (5), (20)) v(n) JOIN based d ON d.symbol = e.symbol AND d.i = e.i + n
GROUP BY ALL
