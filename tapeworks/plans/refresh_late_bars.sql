-- Daily cash signals of all bars, against those of the bars received before the latest trading day.
WITH valid AS (
    SELECT *, CAST(ts AS DATE) AS day FROM cash_bars
    WHERE CAST(ts AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:29:00' AND volume >= 0 AND cum_vol >= 0
      AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND vwap >= 0
      AND NOT (open::VARCHAR = 'nan' OR high::VARCHAR = 'nan' OR low::VARCHAR = 'nan' OR close::VARCHAR = 'nan' OR vwap::VARCHAR = 'nan')
), both_sets AS (
    SELECT 'all' AS which, * FROM valid
    UNION ALL SELECT 'stored', * FROM valid WHERE received_at < (SELECT date_trunc('day', max(ts)) FROM cash_bars)
), bars AS (
    SELECT * FROM both_sets QUALIFY row_number() OVER (PARTITION BY which, symbol, ts ORDER BY received_at, volume, close) = 1
), daily AS (
    SELECT which, symbol, day, sum(CASE WHEN volume > 0 THEN volume END)::BIGINT AS day_volume, sum(CASE WHEN hour(ts) = 15 THEN volume ELSE 0 END)::BIGINT AS l30_volume
    FROM bars GROUP BY ALL
), based AS (
    SELECT *, sum(day_volume) OVER w / count(day_volume) OVER w AS baseline
    FROM daily WINDOW w AS (PARTITION BY which, symbol ORDER BY day ROWS BETWEEN 61 PRECEDING AND 2 PRECEDING)
), signals AS (
    SELECT which, symbol, day, any_value(day_volume) AS day_volume, any_value(baseline) AS baseline, count_if(volume > baseline * 0.01648) AS spk_t_vr, any_value(l30_volume) AS l30_volume
    FROM based JOIN bars USING (which, symbol, day) WHERE baseline IS NOT NULL GROUP BY ALL
)
SELECT a.symbol, a.day AS trade_date, a.day_volume, a.baseline, a.spk_t_vr, a.l30_volume,
       CASE WHEN s.symbol IS NULL THEN 'new' WHEN (a.day_volume, a.baseline, a.spk_t_vr, a.l30_volume) IS NOT DISTINCT FROM (s.day_volume, s.baseline, s.spk_t_vr, s.l30_volume)
            THEN 'same' ELSE 'changed' END AS change
FROM (FROM signals WHERE which = 'all') a LEFT JOIN (FROM signals WHERE which = 'stored') s USING (symbol, day)
