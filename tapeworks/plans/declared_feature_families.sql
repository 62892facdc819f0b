-- First price and delivery rows by symbol and day, delivered share, and quantity against its lagged mean.
WITH price AS (
  SELECT trim(symbol) AS symbol, trade_date, close, tottrdqty FROM cash_eod
  QUALIFY row_number() OVER (PARTITION BY trim(symbol), trade_date ORDER BY report_file, line_no, series, close) = 1
), delivery AS (
  SELECT trim(symbol) AS symbol, trade_date, deliverable_quantity FROM delivery_report
  QUALIFY row_number() OVER (PARTITION BY trim(symbol), trade_date ORDER BY report_file, sr_no, series, quantity_traded) = 1
), based AS (
  SELECT *, avg(deliverable_quantity) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 61 PRECEDING AND 2 PRECEDING) AS baseline FROM delivery
)
SELECT symbol, trade_date, close, tottrdqty, deliverable_quantity, deliverable_quantity / nullif(tottrdqty, 0) * 100 AS delivered_pct,
       deliverable_quantity / nullif(baseline, 0) AS delivery_ratio
FROM price FULL JOIN based USING (symbol, trade_date)
