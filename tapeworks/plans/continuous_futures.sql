-- The nearest contract by symbol and day, earlier prices scaled at each change of contract.
WITH rows AS (
  SELECT trim(symbol) AS symbol, trade_date, expiry_dt, close, open_int FROM futures_eod
  WHERE (instrument LIKE '%FUT%' OR instrument IN ('IDF', 'STF')) AND close > 0 AND close::VARCHAR <> 'nan' AND expiry_dt >= trade_date
  QUALIFY row_number() OVER (PARTITION BY trim(symbol), trade_date, expiry_dt ORDER BY report_file, line_no, close) = 1
), fronts AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY expiry_dt) = 1
), before AS (
  SELECT *, lag(trade_date) OVER w AS old_date, lag(expiry_dt) OVER w AS old_expiry, lag(close) OVER w AS old_close
  FROM fronts WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), factors AS (
  SELECT b.*, coalesce(b.old_expiry <> b.expiry_dt, false) AS rolled, CASE WHEN b.old_expiry <> b.expiry_dt THEN coalesce(r.close / b.old_close, 1) ELSE 1 END AS factor
  FROM before b LEFT JOIN rows r ON r.symbol = b.symbol AND r.trade_date = b.old_date AND r.expiry_dt = b.expiry_dt
)
SELECT symbol, trade_date, expiry_dt, close, open_int, rolled, close * coalesce(product(factor) OVER later, 1) AS adj_close
FROM factors WINDOW later AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
