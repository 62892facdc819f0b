-- Index and stock futures of the contract master with parsed expiries.
SELECT token, instrument, symbol, trading_symbol,
       CAST(try_strptime(regexp_replace(expiry, '^\s+|\s+$', '', 'g'), '%d-%b-%Y') AS DATE) AS expiry, lot_size
FROM contract_master WHERE instrument IN ('FUTIDX', 'FUTSTK')
