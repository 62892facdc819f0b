-- Futures end-of-day rows with instrument codes and traded value harmonised.
SELECT symbol, expiry_dt, trade_date,
       CASE instrument WHEN 'IDF' THEN 'FUTIDX' WHEN 'STF' THEN 'FUTSTK' ELSE instrument END AS instrument,
       CASE WHEN report_file LIKE '%\_F\_0000.csv.zip' ESCAPE '\' THEN val_inlakh / 100000 ELSE val_inlakh END AS val_inlakh,
       contracts
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, expiry_dt, trade_date ORDER BY report_file, line_no, close, "instrument", "open", "high", "low", "settle_pr", "contracts", "val_inlakh", "open_int", "chg_in_oi", "underlying_pr") AS rn
      FROM (SELECT * REPLACE (regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol) FROM futures_eod
    WHERE instrument LIKE '%FUT%' OR instrument IN ('IDF', 'STF'))) WHERE rn = 1
