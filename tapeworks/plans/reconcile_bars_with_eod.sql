WITH first_bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, volume) AS rn
  FROM cash_bars
  WHERE ts::TIME BETWEEN TIME '09:15:00' AND TIME '15:29:00'
    AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND vwap >= 0 AND volume >= 0 AND cum_vol >= 0
    AND (isfinite(open) OR isinf(open)) AND (isfinite(high) OR isinf(high))
    AND (isfinite(low) OR isinf(low)) AND (isfinite(close) OR isinf(close)) AND (isfinite(vwap) OR isinf(vwap))
), b AS (
  SELECT symbol, ts::DATE AS trade_date, count(*) AS bars, max(high) AS bar_high, min(low) AS bar_low,
         sum(volume)::BIGINT AS bar_volume
  FROM first_bars WHERE rn = 1 GROUP BY ALL
), r AS (
  SELECT trim(symbol) AS symbol, trade_date, high, low, tottrdqty,
         row_number() OVER (PARTITION BY trim(symbol), trade_date ORDER BY report_file, line_no, series, close) AS rn
  FROM cash_eod
), e AS (
  SELECT symbol, trade_date, high AS eod_high, low AS eod_low, tottrdqty AS eod_volume FROM r WHERE rn = 1
)
SELECT coalesce(b.symbol, e.symbol) AS symbol, coalesce(b.trade_date, e.trade_date) AS trade_date,
       coalesce(bars, 0) AS bars, bar_high, eod_high, bar_low, eod_low, bar_volume, eod_volume,
       eod_volume - bar_volume AS volume_gap,
       CASE WHEN b.symbol IS NULL THEN 'no bars' WHEN e.symbol IS NULL THEN 'no report'
            WHEN bar_high > eod_high OR bar_low < eod_low OR NOT (isfinite(eod_high) OR isinf(eod_high))
              OR NOT (isfinite(eod_low) OR isinf(eod_low)) THEN 'outside range' ELSE 'ok' END AS status
FROM b FULL JOIN e ON b.symbol = e.symbol AND b.trade_date = e.trade_date
