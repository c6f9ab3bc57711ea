-- Silver trades: rows passing valid_price, valid_quantity and has_symbol (NULL fails), with notional.
SELECT symbol, trade_id, price, quantity, trade_ts, is_buyer_maker, price * quantity AS notional
FROM trades
WHERE coalesce(price > 0, false) AND coalesce(quantity > 0, false) AND symbol IS NOT NULL
