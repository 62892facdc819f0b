-- One row per cash minute with F1, F2, F3 alongside, F2 and F3 falling back per symbol.
WITH c AS (
    SELECT * FROM cash_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol) = 1
),
f AS (
    SELECT * FROM futures_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, fut_series ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coi, oi) = 1
),
has AS (
    SELECT symbol, bool_or(fut_series = 'F2') AS has2, bool_or(fut_series = 'F3') AS has3 FROM futures_bars GROUP BY symbol
),
w AS (
    SELECT c.symbol, c.ts AS dt, CAST(c.ts AS DATE) AS date, strftime(c.ts, '%H:%M:%S') AS time,
           c.open, c.high, c.low, c.close, c.vwap, c.volume, c.cum_vol,
           f1.open AS F1_open, f1.high AS F1_high, f1.low AS F1_low, f1.close AS F1_close, f1.vwap AS F1_vwap, f1.volume AS F1_volume, f1.cum_vol AS F1_cum_vol, f1.coi AS F1_coi, f1.oi AS F1_oi, f2.open AS G2_open, f2.high AS G2_high, f2.low AS G2_low, f2.close AS G2_close, f2.vwap AS G2_vwap, f2.volume AS G2_volume, f2.cum_vol AS G2_cum_vol, f2.coi AS G2_coi, f2.oi AS G2_oi, f3.open AS G3_open, f3.high AS G3_high, f3.low AS G3_low, f3.close AS G3_close, f3.vwap AS G3_vwap, f3.volume AS G3_volume, f3.cum_vol AS G3_cum_vol, f3.coi AS G3_coi, f3.oi AS G3_oi,
           coalesce(h.has2, false) AS has2, coalesce(h.has3, false) AS has3
    FROM c
    LEFT JOIN f f1 ON f1.symbol = c.symbol AND f1.ts = c.ts AND f1.fut_series = 'F1'
    LEFT JOIN f f2 ON f2.symbol = c.symbol AND f2.ts = c.ts AND f2.fut_series = 'F2'
    LEFT JOIN f f3 ON f3.symbol = c.symbol AND f3.ts = c.ts AND f3.fut_series = 'F3'
    LEFT JOIN has h ON h.symbol = c.symbol
)
SELECT symbol, dt, date, time, open, high, low, close, vwap, volume, cum_vol,
       F1_open, F1_high, F1_low, F1_close, F1_vwap, F1_volume, F1_cum_vol, F1_coi, F1_oi,
       CASE WHEN has2 THEN G2_open ELSE F1_open END AS F2_open, CASE WHEN has2 THEN G2_high ELSE F1_high END AS F2_high, CASE WHEN has2 THEN G2_low ELSE F1_low END AS F2_low, CASE WHEN has2 THEN G2_close ELSE F1_close END AS F2_close, CASE WHEN has2 THEN G2_vwap ELSE F1_vwap END AS F2_vwap, CASE WHEN has2 THEN G2_volume ELSE F1_volume END AS F2_volume, CASE WHEN has2 THEN G2_cum_vol ELSE F1_cum_vol END AS F2_cum_vol, CASE WHEN has2 THEN G2_coi ELSE F1_coi END AS F2_coi, CASE WHEN has2 THEN G2_oi ELSE F1_oi END AS F2_oi,
       CASE WHEN has3 THEN G3_open WHEN has2 THEN G2_open ELSE F1_open END AS F3_open, CASE WHEN has3 THEN G3_high WHEN has2 THEN G2_high ELSE F1_high END AS F3_high, CASE WHEN has3 THEN G3_low WHEN has2 THEN G2_low ELSE F1_low END AS F3_low, CASE WHEN has3 THEN G3_close WHEN has2 THEN G2_close ELSE F1_close END AS F3_close, CASE WHEN has3 THEN G3_vwap WHEN has2 THEN G2_vwap ELSE F1_vwap END AS F3_vwap, CASE WHEN has3 THEN G3_volume WHEN has2 THEN G2_volume ELSE F1_volume END AS F3_volume, CASE WHEN has3 THEN G3_cum_vol WHEN has2 THEN G2_cum_vol ELSE F1_cum_vol END AS F3_cum_vol, CASE WHEN has3 THEN G3_coi WHEN has2 THEN G2_coi ELSE F1_coi END AS F3_coi, CASE WHEN has3 THEN G3_oi WHEN has2 THEN G2_oi ELSE F1_oi END AS F3_oi
FROM w
