-- Bar keys delivered more than once with differing values.
SELECT 'cash' AS market, symbol, ts, CAST(NULL AS VARCHAR) AS fut_series, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
           min(first_key).volume AS first_volume, max(last_key).volume AS last_volume
    FROM (SELECT symbol, ts, open, high, low, close, vwap, volume, cum_vol, count(*) AS n,
                 min({'r': received_at, 'volume': volume}) AS first_key,
                 max({'r': received_at, 'volume': volume}) AS last_key
          FROM cash_bars GROUP BY symbol, ts, open, high, low, close, vwap, volume, cum_vol)
    GROUP BY symbol, ts HAVING count(*) >= 2
UNION ALL
SELECT 'futures' AS market, symbol, ts, fut_series, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
           min(first_key).volume AS first_volume, max(last_key).volume AS last_volume
    FROM (SELECT symbol, ts, fut_series, open, high, low, close, vwap, volume, cum_vol, coi, oi, count(*) AS n,
                 min({'r': received_at, 'volume': volume}) AS first_key,
                 max({'r': received_at, 'volume': volume}) AS last_key
          FROM futures_bars GROUP BY symbol, ts, fut_series, open, high, low, close, vwap, volume, cum_vol, coi, oi)
    GROUP BY symbol, ts, fut_series HAVING count(*) >= 2
