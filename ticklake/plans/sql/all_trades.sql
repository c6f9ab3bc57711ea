-- Every row of the trades table.
SELECT trade_id, symbol, price, quantity, trade_ts, is_buyer_maker, ingest_ts, source_file FROM trades
