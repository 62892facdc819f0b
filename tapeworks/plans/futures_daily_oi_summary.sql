-- Per futures symbol and day: summed OI build-up and unwinding by zone.
WITH valid AS (
    SELECT *, CAST(ts AS DATE) AS trade_date, coalesce(coi, 0) AS coi0
    FROM futures_bars
    WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) > 33300
      AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) <= 55740
      AND open > 0 AND (isfinite(open) OR isinf(open)) AND high > 0 AND (isfinite(high) OR isinf(high))
      AND low > 0 AND (isfinite(low) OR isinf(low)) AND close > 0 AND (isfinite(close) OR isinf(close))
      AND vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)) AND volume >= 0 AND cum_vol >= 0 AND oi >= 0
),
clean AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts, fut_series
                                     ORDER BY received_at, volume, close, open, high, low, vwap, cum_vol, coalesce(coi, 0), oi) AS rn
        FROM valid) WHERE rn = 1
),
minutes AS (
    SELECT symbol, ts, trade_date,
           max(CASE WHEN fut_series = 'F1' THEN open END) AS open,
           max(CASE WHEN fut_series = 'F1' THEN high END) AS high,
           max(CASE WHEN fut_series = 'F1' THEN low END) AS low,
           max(CASE WHEN fut_series = 'F1' THEN close END) AS close,
           sum(volume) AS t_volume, sum(coi0) AS t_coi, sum(oi) AS t_oi, count(*) AS series
    FROM clean GROUP BY symbol, ts, trade_date
),
daily AS (
    SELECT symbol, trade_date, sum(t_volume) AS day_volume, max(high) AS day_high, min(low) AS day_low,
           avg(CASE WHEN t_coi > 0 THEN t_coi ELSE 0 END) AS avg_oi_form,
           avg(CASE WHEN t_coi < 0 THEN t_coi ELSE 0 END) AS avg_oi_cover
    FROM minutes GROUP BY symbol, trade_date
),
base AS (
    SELECT *, day_high - day_low AS day_range,
           sum(day_volume) OVER w AS fsum, count(day_volume) OVER w AS fn,
           avg(avg_oi_form) OVER w AS mov_avg_oi_form, avg(avg_oi_cover) OVER w AS mov_avg_oi_cover
    FROM daily
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 61 PRECEDING AND 2 PRECEDING)
),
sig AS (
    SELECT m.*, b.day_range, b.day_low,
           b.fsum / b.fn * 0.01648 AS smavol,
           CASE WHEN b.fsum > 0 THEN m.t_volume / (b.fsum / b.fn * 0.01648) END AS ratio,
           coalesce(b.fn > 0 AND b.fsum > 0
                    AND CAST(m.t_volume AS HUGEINT) * b.fn * 100000 > CAST(b.fsum AS HUGEINT) * 1648, false) AS spike,
           CASE WHEN m.t_oi <> 0 THEN CAST(m.t_coi AS DECIMAL(38, 10)) * 100 / m.t_oi END AS p,
           m.t_oi > 0 AND m.t_coi * 100 > m.t_oi AND m.t_coi * 100 < 10 * m.t_oi AS form,
           m.t_oi > 0 AND m.t_coi * 100 < -m.t_oi AND m.t_coi * 100 > -10 * m.t_oi AS cover,
           coalesce(m.close < b.day_range * 0.3 + b.day_low, false) AS zl,
           coalesce(m.close > b.day_range * 0.7 + b.day_low, false) AS zh,
           coalesce(NOT (m.close < b.day_range * 0.3 + b.day_low)
                    AND NOT (m.close > b.day_range * 0.7 + b.day_low), false) AS zm,
           coalesce(m.close <= b.day_range * 0.5 + b.day_low, false) AS lh,
           coalesce(m.close > b.day_range * 0.5 + b.day_low, false) AS hh,
           hour(m.ts) = 15 AS closing
    FROM minutes m JOIN base b USING (symbol, trade_date)
)
SELECT symbol, trade_date,
       CAST(round(sum(CASE WHEN form THEN p ELSE 0 END), 2) AS DOUBLE) AS t_spk_oi_form,
       CAST(round(sum(CASE WHEN form AND zl THEN p ELSE 0 END), 2) AS DOUBLE) AS l_spk_oi_form,
       CAST(round(sum(CASE WHEN form AND zm THEN p ELSE 0 END), 2) AS DOUBLE) AS m_spk_oi_form,
       CAST(round(sum(CASE WHEN form AND zh THEN p ELSE 0 END), 2) AS DOUBLE) AS h_spk_oi_form,
       CAST(round(sum(CASE WHEN cover THEN p ELSE 0 END), 2) AS DOUBLE) AS t_spk_oi_cover,
       CAST(round(sum(CASE WHEN cover AND zl THEN p ELSE 0 END), 2) AS DOUBLE) AS l_spk_oi_cover,
       CAST(round(sum(CASE WHEN cover AND zm THEN p ELSE 0 END), 2) AS DOUBLE) AS m_spk_oi_cover,
       CAST(round(sum(CASE WHEN cover AND zh THEN p ELSE 0 END), 2) AS DOUBLE) AS h_spk_oi_cover,
       CAST(round(sum(CASE WHEN form AND closing THEN p ELSE 0 END), 2) AS DOUBLE) AS l30_oi_form,
       CAST(round(sum(CASE WHEN cover AND closing THEN p ELSE 0 END), 2) AS DOUBLE) AS l30_oi_cover
FROM sig GROUP BY symbol, trade_date
