-- Instruments flagged exactly 'Yes' for feature generation with complete rows.
SELECT symbol, file_symbol, fut_root, token, ordinal FROM (SELECT * FROM instruments
WHERE sum_gen = 'Yes' AND symbol IS NOT NULL AND file_symbol IS NOT NULL AND fut_root IS NOT NULL
  AND token IS NOT NULL AND isin IS NOT NULL AND sector IS NOT NULL AND sum_gen IS NOT NULL
  AND listed_on IS NOT NULL AND ordinal IS NOT NULL)
