-- New-pull cash rows dated after each symbol's latest archived day; cutoff is the start of the latest trading day.
WITH t AS (SELECT (SELECT CAST(max(CAST(ts AS DATE)) AS TIMESTAMP) FROM cash_bars) AS cut),
archived AS (
    SELECT symbol, max(CAST(ts AS DATE)) AS latest FROM cash_bars WHERE received_at < (SELECT cut FROM t) GROUP BY symbol
)
SELECT b.* FROM cash_bars b LEFT JOIN archived a ON a.symbol = b.symbol
WHERE b.received_at >= (SELECT cut FROM t) AND (a.latest IS NULL OR CAST(b.ts AS DATE) > a.latest)
