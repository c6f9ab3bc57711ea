-- Trades passing every quality rule, all eight columns unchanged.
SELECT trade_id, symbol, price, quantity, trade_ts, is_buyer_maker, ingest_ts, source_file
FROM trades
WHERE coalesce(price > 0, false) AND coalesce(quantity > 0, false) AND symbol IS NOT NULL
