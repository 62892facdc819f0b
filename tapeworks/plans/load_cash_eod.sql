-- Cash end-of-day rows of accepted files, first row per symbol and date.
WITH ok AS (
    SELECT * REPLACE (regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol, regexp_replace(series, '^\s+|\s+$', '', 'g') AS series) FROM cash_eod
    WHERE report_file NOT IN (SELECT report_file FROM cash_eod WHERE open IS NULL OR open < 0 OR NOT (isfinite(open) OR isinf(open)) OR high IS NULL OR high < 0 OR NOT (isfinite(high) OR isinf(high)) OR low IS NULL OR low < 0 OR NOT (isfinite(low) OR isinf(low)) OR close IS NULL OR close < 0 OR NOT (isfinite(close) OR isinf(close)) OR prevclose IS NULL OR prevclose < 0 OR NOT (isfinite(prevclose) OR isinf(prevclose)) OR tottrdqty IS NULL OR tottrdqty < 0 OR NOT true OR tottrdval IS NULL OR tottrdval < 0 OR NOT (isfinite(tottrdval) OR isinf(tottrdval)))
)
SELECT symbol, series, open, high, low, close, last, prevclose, tottrdqty, tottrdval, trade_date,
       totaltrades, isin, avg_price, deliv_qty, deliv_per
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY report_file, line_no, series, close, "open", "high", "low", "last", "prevclose", "tottrdqty", "tottrdval", "totaltrades", "isin", "avg_price", "deliv_qty", "deliv_per") AS rn
      FROM ok) WHERE rn = 1
