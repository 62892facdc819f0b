-- Report files by family and report date, with row counts.
WITH f AS (
    SELECT report_file, 'cash_eod' AS tab, count(*) AS rows FROM cash_eod GROUP BY 1
    UNION ALL SELECT report_file, 'futures_eod', count(*) FROM futures_eod GROUP BY 1
    UNION ALL SELECT report_file, 'delivery_report', count(*) FROM delivery_report GROUP BY 1
    UNION ALL SELECT report_file, 'participant_positions', count(*) FROM participant_positions GROUP BY 1
)
SELECT report_file,
       CASE WHEN tab = 'cash_eod' AND regexp_matches(report_file, '^cm.*bhav\.csv$') THEN 'cash_legacy'
            WHEN tab = 'cash_eod' AND starts_with(report_file, 'sec_bhavdata_full_') THEN 'cash_full'
            WHEN tab = 'futures_eod' AND regexp_matches(report_file, '^fo.*bhav\.csv$') THEN 'futures_legacy'
            WHEN tab = 'futures_eod' AND ends_with(report_file, '_F_0000.csv.zip') THEN 'futures_zipped'
            WHEN tab = 'delivery_report' AND regexp_matches(report_file, '^MTO_.*\.DAT$') THEN 'delivery'
            WHEN tab = 'participant_positions' AND starts_with(report_file, 'fao_participant_oi_') THEN 'participant_oi'
            WHEN tab = 'participant_positions' AND starts_with(report_file, 'fao_participant_vol_') THEN 'participant_volume'
       END AS family,
       CAST(CASE WHEN tab IN ('cash_eod', 'futures_eod') AND regexp_matches(report_file, '^(cm|fo)\d{2}[A-Za-z]{3}\d{4}bhav')
                 THEN try_strptime(substr(report_file, 3, 9), '%d%b%Y')
                 WHEN ends_with(report_file, '_F_0000.csv.zip')
                 THEN try_strptime(regexp_extract(report_file, '_(\d{8})_F_0000', 1), '%Y%m%d')
                 ELSE try_strptime(regexp_extract(report_file, '(\d{8})', 1), '%d%m%Y') END AS DATE) AS report_date,
       CAST(rows AS BIGINT) AS rows
FROM f
