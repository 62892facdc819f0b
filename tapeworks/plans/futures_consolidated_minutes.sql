-- One row per futures symbol and minute: F1 prices, totals over all series.
WITH valid AS (
    SELECT *, CAST(ts AS DATE) AS trade_date, coalesce(coi, 0) AS coi0
    FROM futures_bars
    WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) > 33300
      AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) <= 55740
      AND open > 0 AND (isfinite(open) OR isinf(open)) AND high > 0 AND (isfinite(high) OR isinf(high))
      AND low > 0 AND (isfinite(low) OR isinf(low)) AND close > 0 AND (isfinite(close) OR isinf(close))
      AND vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)) AND volume >= 0 AND cum_vol >= 0 AND oi >= 0
),
clean AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts, fut_series
                                     ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coalesce(coi, 0), oi) AS rn
        FROM valid) WHERE rn = 1
),
minutes AS (
    SELECT symbol, ts, trade_date,
           max(CASE WHEN fut_series = 'F1' THEN open END) AS open,
           max(CASE WHEN fut_series = 'F1' THEN high END) AS high,
           max(CASE WHEN fut_series = 'F1' THEN low END) AS low,
           max(CASE WHEN fut_series = 'F1' THEN close END) AS close,
           sum(volume) AS t_volume, sum(coi0) AS t_coi, sum(oi) AS t_oi, count(*) AS series
    FROM clean GROUP BY symbol, ts, trade_date
)
SELECT symbol, ts, open, high, low, close, CAST(t_volume AS BIGINT) AS t_volume,
       CAST(t_coi AS BIGINT) AS t_coi, CAST(t_oi AS BIGINT) AS t_oi, CAST(series AS BIGINT) AS series
FROM minutes
