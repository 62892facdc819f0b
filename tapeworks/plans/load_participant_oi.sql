-- Participant-wise 'oi' reports, first row per client type and date.
SELECT client_type, future_index_long, future_index_short, future_stock_long, future_stock_short, option_index_call_long, option_index_put_long, option_index_call_short, option_index_put_short, option_stock_call_long, option_stock_put_long, option_stock_call_short, option_stock_put_short, total_long_contracts, total_short_contracts, trade_date
FROM (SELECT *, row_number() OVER (PARTITION BY client_type, trade_date ORDER BY report_file, total_long_contracts, "future_index_long", "future_index_short", "future_stock_long", "future_stock_short", "option_index_call_long", "option_index_put_long", "option_index_call_short", "option_index_put_short", "option_stock_call_long", "option_stock_put_long", "option_stock_call_short", "option_stock_put_short", "total_short_contracts") AS rn
      FROM (SELECT * REPLACE (regexp_replace(client_type, '^\s+|\s+$', '', 'g') AS client_type) FROM participant_positions
            WHERE report_kind = 'oi'))
WHERE rn = 1
