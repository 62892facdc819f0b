-- The first delivery of every futures minute, with the archive file that it belongs to.
SELECT symbol || '_' || fut_series || '.csv' AS file_name, symbol, fut_series, ts AS dt, ts::DATE AS date, strftime(ts, '%H:%M:%S') AS time,
  open, high, low, close, vwap, volume, cum_vol, coi, oi
FROM futures_bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts, fut_series ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coi, oi) = 1
