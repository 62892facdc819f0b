-- Rows that would break each table's declared key and check.
WITH bars AS (
  SELECT 'cash_bars' AS t, CASE WHEN symbol IS NOT NULL AND ts IS NOT NULL THEN concat_ws('|', symbol, ts) END AS k,
    coalesce((open <= 0 AND NOT isnan(open)) OR (high <= 0 AND NOT isnan(high)) OR (low <= 0 AND NOT isnan(low)) OR (close <= 0 AND NOT isnan(close))
      OR (vwap < 0 AND NOT isnan(vwap)) OR volume < 0 OR cum_vol < 0, false) AS b FROM cash_bars
  UNION ALL
  SELECT 'futures_bars', CASE WHEN symbol IS NOT NULL AND ts IS NOT NULL AND fut_series IS NOT NULL THEN concat_ws('|', symbol, ts, fut_series) END,
    coalesce(oi < 0 OR volume < 0 OR cum_vol < 0 OR fut_series NOT IN ('F1', 'F2', 'F3'), false) FROM futures_bars
  UNION ALL
  SELECT 'cash_eod', CASE WHEN symbol IS NOT NULL AND trade_date IS NOT NULL THEN concat_ws('|', symbol, trade_date) END, false FROM cash_eod
  UNION ALL
  SELECT 'delivery_report', CASE WHEN symbol IS NOT NULL AND trade_date IS NOT NULL THEN concat_ws('|', symbol, trade_date) END, false FROM delivery_report
  UNION ALL
  SELECT 'futures_eod', CASE WHEN symbol IS NOT NULL AND expiry_dt IS NOT NULL AND trade_date IS NOT NULL THEN concat_ws('|', symbol, expiry_dt, trade_date) END, false
  FROM futures_eod WHERE instrument LIKE '%FUT%' OR instrument IN ('IDF', 'STF')
  UNION ALL
  SELECT CASE report_kind WHEN 'oi' THEN 'participant_oi' ELSE 'participant_volume' END,
    CASE WHEN client_type IS NOT NULL AND trade_date IS NOT NULL THEN concat_ws('|', client_type, trade_date) END, false
  FROM participant_positions WHERE report_kind IN ('oi', 'vol')
), sums AS (
  SELECT t, count(*) AS n, count(*) - count(DISTINCT k) AS k, count(*) FILTER (b) AS c FROM bars GROUP BY t
)
SELECT t AS table_name, 'key' AS "constraint", n AS rows_read, k AS rows_broken FROM sums
UNION ALL SELECT t, 'check', n, c FROM sums
