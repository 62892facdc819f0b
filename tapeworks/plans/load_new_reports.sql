-- Each report file with its data lines and status, and what a load since the latest report date does with it.
WITH lines AS (
  SELECT path, line_no, string_split(path, '/')[-1] AS file, min(text) AS text
  FROM report_files WHERE path IS NOT NULL GROUP BY path, line_no
), named AS (
  SELECT *, CASE
      WHEN regexp_matches(file, '^cm.*bhav\.csv$') THEN 'cash_legacy'
      WHEN file LIKE 'sec\_bhavdata\_full\_%' ESCAPE '\' THEN 'cash_full'
      WHEN regexp_matches(file, '^fo.*bhav\.csv$') THEN 'futures_legacy'
      WHEN file LIKE '%\_F\_0000.csv.zip' ESCAPE '\' THEN 'futures_zipped'
      WHEN regexp_matches(file, '^MTO_.*\.DAT$') THEN 'delivery'
      WHEN file LIKE 'fao\_participant\_oi\_%' ESCAPE '\' THEN 'participant_oi'
      WHEN file LIKE 'fao\_participant\_vol\_%' ESCAPE '\' THEN 'participant_volume' END AS family,
    list_transform(string_split(text, ','), lambda v: regexp_replace(v, '^\s+|\s+$', '', 'g')) AS f
  FROM lines
), data AS (
  SELECT * FROM named
  WHERE family IS NOT NULL AND text <> '' AND trim(text, E' \t\r\n') <> ''
    AND line_no > CASE WHEN family = 'delivery' THEN 4 WHEN family LIKE 'participant%' THEN 2 ELSE 1 END
    AND (family <> 'futures_legacy' OR f[1] IN ('FUTIDX', 'FUTSTK')) AND (family <> 'futures_zipped' OR f[2] IN ('IDF', 'STF'))
), checked AS (
  SELECT *, CASE family
      WHEN 'cash_legacy' THEN f[3:10] || [f[12]]
      WHEN 'cash_full' THEN f[4:7] || f[9:13]
      WHEN 'futures_legacy' THEN f[6:14]
      WHEN 'futures_zipped' THEN f[7:16]
      WHEN 'delivery' THEN [f[2]] || f[5:7]
      ELSE f[2:15] END AS numbers
  FROM data
), files AS (
  SELECT DISTINCT path, family, coalesce(try_strptime(regexp_extract(file, '\d{2}[A-Z]{3}\d{4}'), '%d%b%Y'), try_strptime(regexp_extract(file, '_(\d{8})_F', 1), '%Y%m%d'),
    try_strptime(regexp_extract(file, '\d{8}'), '%d%m%Y'))::DATE AS report_date
  FROM named WHERE family IS NOT NULL
)
SELECT path, report_date, CASE WHEN report_date < (SELECT max(report_date) FROM files) THEN 'unchanged' ELSE 'new' END AS action, count(line_no) AS rows,
  CASE WHEN bool_or(len(list_filter(numbers, lambda v: try_cast(v AS DOUBLE) IS NULL)) > 0) THEN 'rejected' ELSE 'loaded' END AS status
FROM files LEFT JOIN checked USING (path) GROUP BY path, report_date
