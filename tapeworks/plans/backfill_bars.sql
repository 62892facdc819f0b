-- Clean bar rows of the flagged universe, one per key; futures only for symbols with an F1 row.
WITH syms AS (
    SELECT symbol FROM instruments
    WHERE sum_gen = 'Yes' AND symbol IS NOT NULL AND file_symbol IS NOT NULL AND fut_root IS NOT NULL
      AND token IS NOT NULL AND isin IS NOT NULL AND sector IS NOT NULL AND listed_on IS NOT NULL
      AND ordinal IS NOT NULL
),
c AS (
    SELECT * FROM cash_bars WHERE symbol IN (SELECT symbol FROM syms) AND (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) BETWEEN 33300 AND 55740 AND coalesce(open > 0 AND (isfinite(open) OR isinf(open)), false) AND coalesce(high > 0 AND (isfinite(high) OR isinf(high)), false) AND coalesce(low > 0 AND (isfinite(low) OR isinf(low)), false) AND coalesce(close > 0 AND (isfinite(close) OR isinf(close)), false) AND coalesce(vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)), false) AND coalesce(volume >= 0, false) AND coalesce(cum_vol >= 0, false)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol) = 1
),
f AS (
    SELECT * REPLACE (coalesce(coi, 0) AS coi) FROM futures_bars
    WHERE symbol IN (SELECT symbol FROM syms) AND (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) > 33300 AND (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) <= 55740 AND coalesce(open > 0 AND (isfinite(open) OR isinf(open)), false) AND coalesce(high > 0 AND (isfinite(high) OR isinf(high)), false) AND coalesce(low > 0 AND (isfinite(low) OR isinf(low)), false) AND coalesce(close > 0 AND (isfinite(close) OR isinf(close)), false) AND coalesce(vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)), false) AND coalesce(volume >= 0, false) AND coalesce(cum_vol >= 0, false) AND coalesce(oi >= 0, false)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, fut_series ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coalesce(coi, 0), oi) = 1
)
SELECT 'cash' AS market, symbol, ts, CAST(NULL AS VARCHAR) AS fut_series, open, high, low, close, vwap, volume, cum_vol,
       CAST(NULL AS BIGINT) AS coi, CAST(NULL AS BIGINT) AS oi FROM c
UNION ALL
SELECT 'futures', symbol, ts, fut_series, open, high, low, close, vwap, volume, cum_vol, coi, oi FROM f
WHERE symbol IN (SELECT symbol FROM f WHERE fut_series = 'F1')
