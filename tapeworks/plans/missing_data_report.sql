-- Universe symbols without cash bars, or expecting futures without F1 bars.
SELECT symbol AS name,
       CASE WHEN symbol NOT IN (SELECT symbol FROM cash_bars WHERE symbol IS NOT NULL) THEN 'NSE' ELSE 'NFO' END AS exchange,
       CAST(ordinal AS BIGINT) AS index
FROM instruments
WHERE symbol NOT IN (SELECT symbol FROM cash_bars WHERE symbol IS NOT NULL)
   OR (fut_root <> '0' AND symbol NOT IN (SELECT symbol FROM futures_bars WHERE fut_series = 'F1' AND symbol IS NOT NULL))
