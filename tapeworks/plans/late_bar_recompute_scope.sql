-- Late symbol-days and the next span+1 days of each symbol; cutoff is the start of the latest trading day, span 60.
WITH t AS (SELECT (SELECT CAST(max(CAST(ts AS DATE)) AS TIMESTAMP) FROM cash_bars) AS cut),
p AS (SELECT max(CAST(ts AS DATE)) AS p FROM cash_bars WHERE received_at < (SELECT cut FROM t)),
late AS (
    SELECT DISTINCT symbol, CAST(ts AS DATE) AS d FROM cash_bars
    WHERE received_at >= (SELECT cut FROM t) AND CAST(ts AS DATE) <= (SELECT p FROM p)
),
days AS (
    SELECT symbol, d, row_number() OVER (PARTITION BY symbol ORDER BY d) AS i
    FROM (SELECT DISTINCT symbol, CAST(ts AS DATE) AS d FROM cash_bars)
),
li AS (SELECT days.* FROM days JOIN late USING (symbol, d)),
after AS (
    SELECT DISTINCT days.symbol, days.d FROM days JOIN li ON li.symbol = days.symbol
    WHERE days.i > li.i AND days.i <= li.i + 61
)
SELECT symbol, d AS trade_date, 'late' AS reason FROM late
UNION ALL
SELECT symbol, d, 'baseline' FROM after a WHERE NOT EXISTS (SELECT 1 FROM late l WHERE l.symbol = a.symbol AND l.d = a.d)
