-- Delivery rows, first per symbol and date.
SELECT record_type, sr_no, symbol, series, quantity_traded, deliverable_quantity, del_percent, trade_date
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                   ORDER BY report_file, sr_no, series, quantity_traded, "record_type", "deliverable_quantity", "del_percent") AS rn
      FROM (SELECT * REPLACE (regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol, regexp_replace(series, '^\s+|\s+$', '', 'g') AS series) FROM delivery_report))
WHERE rn = 1
