-- Futures bars of the whole range, one row per key, renamed for the second warehouse.
SELECT symbol AS nse_symbol, ts AS "timestamp", fut_series, open, high, low, close, vwap, volume, cum_vol, coi, oi
FROM futures_bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts, fut_series ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coi, oi) = 1
