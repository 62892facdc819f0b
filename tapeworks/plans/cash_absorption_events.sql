-- Cash minutes with a volume spike on a very narrow bar.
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
daily AS (
    SELECT symbol, trade_date, max(high) AS day_high, min(low) AS day_low,
           sum(CASE WHEN volume > 0 THEN volume END) AS day_volume
    FROM clean GROUP BY symbol, trade_date
),
base AS (
    SELECT *, day_high - day_low AS day_range,
           sum(day_volume) OVER w AS fsum, count(day_volume) OVER w AS fn
    FROM daily
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 61 PRECEDING AND 2 PRECEDING)
),
sig AS (
    SELECT c.symbol, c.ts, c.trade_date, c.high, c.low, c.close, c.volume,
           b.fsum / b.fn * 0.01648 AS smavol,
           c.volume / (b.fsum / b.fn * 0.01648) AS volume_ratio,
           CAST(c.volume AS HUGEINT) * b.fn * 100000 > CAST(b.fsum AS HUGEINT) * 1648 AS spike,
           c.close < b.day_range * 0.3 + b.day_low AS ls,
           c.close > b.day_range * 0.7 + b.day_low AS hs,
           c.close <= b.day_range * 0.5 + b.day_low AS lh,
           (c.high - c.low) / (c.high + c.low) * 100 < 0.1 AS narrow,
           hour(c.ts) = 15 AS closing
    FROM clean c JOIN base b USING (symbol, trade_date)
    WHERE b.fn > 0 AND b.fsum > 0
)
SELECT symbol, ts, strftime(ts, '%H:%M') AS time,
       CASE WHEN ls THEN 'l' WHEN hs THEN 'h' ELSE 'm' END AS zone,
       close, volume, volume_ratio
FROM sig WHERE spike AND narrow
