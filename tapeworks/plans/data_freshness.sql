-- Latest date with data per universe symbol in bar and end-of-day tables.
SELECT i.symbol, c.d AS latest_cash_date, f.d AS latest_futures_date, e.d AS latest_eod_date
FROM instruments i
LEFT JOIN (SELECT symbol, max(CAST(ts AS DATE)) AS d FROM cash_bars GROUP BY symbol) c USING (symbol)
LEFT JOIN (SELECT symbol, max(CAST(ts AS DATE)) AS d FROM futures_bars GROUP BY symbol) f USING (symbol)
LEFT JOIN (SELECT regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol, max(trade_date) AS d FROM cash_eod GROUP BY 1) e USING (symbol)
