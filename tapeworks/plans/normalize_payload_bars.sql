-- Payload records typed, session-filtered and validated; repeats kept.
WITH typed AS (
    SELECT exchange,
           TRY_CAST(token AS BIGINT) AS token,
           CASE WHEN regexp_full_match("time", '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("time", '%d-%m-%Y %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match("into", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("into" AS DOUBLE) END AS open, CASE WHEN regexp_full_match("inth", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("inth" AS DOUBLE) END AS high, CASE WHEN regexp_full_match("intl", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("intl" AS DOUBLE) END AS low, CASE WHEN regexp_full_match("intc", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("intc" AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match("intvwap", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("intvwap" AS DOUBLE) END AS vwap, CASE WHEN regexp_full_match("intv", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST("intv" AS DECIMAL(38,6))) AS BIGINT) END AS volume, CASE WHEN regexp_full_match("v", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST("v" AS DECIMAL(38,6))) AS BIGINT) END AS cum_vol,
           coalesce(CASE WHEN regexp_full_match("intoi", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST("intoi" AS DECIMAL(38,6))) AS BIGINT) END, 0) AS coi, CASE WHEN regexp_full_match("oi", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST("oi" AS DECIMAL(38,6))) AS BIGINT) END AS oi, received_at
    FROM bar_payloads
)
SELECT * FROM typed
WHERE ts IS NOT NULL
  AND ((exchange = 'NSE' AND (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) BETWEEN 33300 AND 55740) OR (exchange = 'NFO' AND (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) > 33300 AND (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) <= 55740))
  AND coalesce(open > 0 AND (isfinite(open) OR isinf(open)), false) AND coalesce(high > 0 AND (isfinite(high) OR isinf(high)), false)
  AND coalesce(low > 0 AND (isfinite(low) OR isinf(low)), false) AND coalesce(close > 0 AND (isfinite(close) OR isinf(close)), false)
  AND coalesce(vwap >= 0 AND (isfinite(vwap) OR isinf(vwap)), false) AND coalesce(volume >= 0, false) AND coalesce(cum_vol >= 0, false)
  AND (exchange <> 'NFO' OR coalesce(oi >= 0, false))
