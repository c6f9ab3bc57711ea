-- All trades by trade time, then symbol, then trade id, NULL first in each.
SELECT trade_id, symbol, price, quantity, trade_ts, is_buyer_maker, ingest_ts, source_file
FROM trades
ORDER BY trade_ts ASC NULLS FIRST, symbol ASC NULLS FIRST, trade_id ASC NULLS FIRST
