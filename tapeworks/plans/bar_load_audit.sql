-- Rows read, valid rows, distinct valid keys and repeated keys per market.
SELECT 'cash' AS market, CAST(sum(n) AS BIGINT) AS rows_read, CAST(sum(v) AS BIGINT) AS rows_valid,
           CAST(count_if(v > 0) AS BIGINT) AS distinct_keys, CAST(count_if(v > 1) AS BIGINT) AS keys_repeated
    FROM (SELECT symbol, ts, count(*) AS n, count_if(coalesce(hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 33300 AND 55740, false) AND coalesce(open > 0 AND (isfinite(open) OR isinf(open)), false) AND coalesce(high > 0 AND (isfinite(high) OR isinf(high)), false) AND coalesce(low > 0 AND (isfinite(low) OR isinf(low)), false) AND coalesce(close > 0 AND (isfinite(close) OR isinf(close)), false) AND coalesce(vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)), false) AND coalesce(volume >= 0, false) AND coalesce(cum_vol >= 0, false)) AS v FROM cash_bars GROUP BY symbol, ts)
UNION ALL
SELECT 'futures' AS market, CAST(sum(n) AS BIGINT) AS rows_read, CAST(sum(v) AS BIGINT) AS rows_valid,
           CAST(count_if(v > 0) AS BIGINT) AS distinct_keys, CAST(count_if(v > 1) AS BIGINT) AS keys_repeated
    FROM (SELECT symbol, ts, fut_series, count(*) AS n, count_if(coalesce(hour(ts) * 3600 + minute(ts) * 60 + second(ts) > 33300 AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) <= 55740, false) AND coalesce(open > 0 AND (isfinite(open) OR isinf(open)), false) AND coalesce(high > 0 AND (isfinite(high) OR isinf(high)), false) AND coalesce(low > 0 AND (isfinite(low) OR isinf(low)), false) AND coalesce(close > 0 AND (isfinite(close) OR isinf(close)), false) AND coalesce(vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)), false) AND coalesce(volume >= 0, false) AND coalesce(cum_vol >= 0, false) AND coalesce(oi >= 0, false)) AS v FROM futures_bars GROUP BY symbol, ts, fut_series)
