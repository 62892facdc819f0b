-- Per cash report file: rows, bad rows and load status.
SELECT report_file, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(open IS NULL OR open < 0 OR NOT (isfinite(open) OR isinf(open)) OR high IS NULL OR high < 0 OR NOT (isfinite(high) OR isinf(high)) OR low IS NULL OR low < 0 OR NOT (isfinite(low) OR isinf(low)) OR close IS NULL OR close < 0 OR NOT (isfinite(close) OR isinf(close)) OR prevclose IS NULL OR prevclose < 0 OR NOT (isfinite(prevclose) OR isinf(prevclose)) OR tottrdqty IS NULL OR tottrdqty < 0 OR NOT true OR tottrdval IS NULL OR tottrdval < 0 OR NOT (isfinite(tottrdval) OR isinf(tottrdval))) AS BIGINT) AS bad_rows,
       CASE WHEN count_if(open IS NULL OR open < 0 OR NOT (isfinite(open) OR isinf(open)) OR high IS NULL OR high < 0 OR NOT (isfinite(high) OR isinf(high)) OR low IS NULL OR low < 0 OR NOT (isfinite(low) OR isinf(low)) OR close IS NULL OR close < 0 OR NOT (isfinite(close) OR isinf(close)) OR prevclose IS NULL OR prevclose < 0 OR NOT (isfinite(prevclose) OR isinf(prevclose)) OR tottrdqty IS NULL OR tottrdqty < 0 OR NOT true OR tottrdval IS NULL OR tottrdval < 0 OR NOT (isfinite(tottrdval) OR isinf(tottrdval))) > 0 THEN 'failure' ELSE 'success' END AS status
FROM cash_eod GROUP BY report_file
