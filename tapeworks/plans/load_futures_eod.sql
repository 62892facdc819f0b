-- Futures rows of both report layouts, first per contract and date.
SELECT instrument, symbol, expiry_dt, open, high, low, close, settle_pr, contracts, val_inlakh,
       open_int, chg_in_oi, trade_date, underlying_pr
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, expiry_dt, trade_date ORDER BY report_file, line_no, close, "instrument", "open", "high", "low", "settle_pr", "contracts", "val_inlakh", "open_int", "chg_in_oi", "underlying_pr") AS rn
      FROM (SELECT * REPLACE (regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol) FROM futures_eod
    WHERE instrument LIKE '%FUT%' OR instrument IN ('IDF', 'STF'))) WHERE rn = 1
