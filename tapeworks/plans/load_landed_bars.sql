-- Landed payload bars by the ladder of their own day, futures held on days without cash or F1 records.
WITH plain AS (
    SELECT exchange, token, "time", received_at, CASE WHEN regexp_full_match(COLUMNS('^(int.*|v|oi)$'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN COLUMNS('^(int.*|v|oi)$') END
    FROM landed_payloads
), amounts AS (
    SELECT * REPLACE (TRY_CAST(trunc(TRY_CAST(intv AS DECIMAL(38,6))) AS BIGINT) AS intv, TRY_CAST(trunc(TRY_CAST(v AS DECIMAL(38,6))) AS BIGINT) AS v,
                      TRY_CAST(trunc(TRY_CAST(intoi AS DECIMAL(38,6))) AS BIGINT) AS intoi, TRY_CAST(trunc(TRY_CAST(oi AS DECIMAL(38,6))) AS BIGINT) AS oi)
    FROM plain
), typed AS (
    SELECT exchange, TRY_CAST(token AS BIGINT) AS token,
           CASE WHEN regexp_full_match("time", '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime("time", '%d-%m-%Y %H:%M:%S') END AS ts,
           TRY_CAST("into" AS DOUBLE) AS open, TRY_CAST(inth AS DOUBLE) AS high, TRY_CAST(intl AS DOUBLE) AS low, TRY_CAST(intc AS DOUBLE) AS close,
           TRY_CAST(intvwap AS DOUBLE) AS vwap, intv AS volume, v AS cum_vol, coalesce(intoi, 0) AS coi, oi, received_at
    FROM amounts
), futures AS (
    SELECT token, instrument, symbol, trading_symbol, CAST(try_strptime(trim(expiry), '%d-%b-%Y') AS DATE) AS expiry
    FROM contract_master WHERE instrument IN ('FUTIDX', 'FUTSTK')
), days AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM typed WHERE ts IS NOT NULL),
ladder AS (
    SELECT day, index, 'F' || row_number() OVER (PARTITION BY day, index ORDER BY expiry) AS fut_series, right(name, 8) AS suffix
    FROM (SELECT day, symbol AS index, expiry, min(trading_symbol) AS name FROM days JOIN futures ON expiry >= day
          WHERE instrument = 'FUTIDX' AND symbol IN ('TOPIDX', 'BANKIX', 'FINIX') GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY day, index ORDER BY expiry) <= 3
), named AS (
    SELECT l.day, i.symbol, l.fut_series, min(f.token) AS token
    FROM instruments i JOIN ladder l ON l.index = CASE WHEN i.symbol IN ('BANKIX', 'FINIX') THEN i.symbol ELSE 'TOPIDX' END
    JOIN futures f ON f.trading_symbol = i.fut_root || l.suffix
    WHERE i.fut_root <> '0' GROUP BY ALL
), records AS (
    SELECT 'cash' AS market, i.symbol, NULL AS fut_series, t.* EXCLUDE (exchange, token, coi, oi), NULL::BIGINT AS coi, NULL::BIGINT AS oi
    FROM typed t JOIN instruments i USING (token) WHERE exchange = 'NSE' AND ts IS NOT NULL
    UNION ALL BY NAME
    SELECT 'futures' AS market, n.symbol, n.fut_series, t.* EXCLUDE (exchange, token)
    FROM typed t JOIN named n ON n.token = t.token AND n.day = CAST(ts AS DATE) WHERE exchange = 'NFO'
), gated AS (
    SELECT *, bool_or(market = 'cash') OVER w AND bool_or(coalesce(fut_series = 'F1', false)) OVER w AS complete
    FROM records WINDOW w AS (PARTITION BY symbol, CAST(ts AS DATE))
)
SELECT market, symbol, ts, fut_series, open, high, low, close, vwap, volume, cum_vol, coi, oi,
       CASE WHEN market = 'futures' AND NOT complete THEN 'held' ELSE 'stored' END AS state
FROM gated
WHERE CAST(ts AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:29:00' AND (market = 'cash' OR CAST(ts AS TIME) > TIME '09:15:00')
  AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND vwap >= 0 AND volume >= 0 AND cum_vol >= 0 AND (market = 'cash' OR oi >= 0)
QUALIFY row_number() OVER (PARTITION BY market, symbol, ts, fut_series ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coi, oi) = 1
