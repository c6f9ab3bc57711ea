-- ZEPQUSDZ one-minute candles, in minute order.
WITH silver AS (
    SELECT symbol, trade_id, price, quantity, trade_ts, price * quantity AS notional
    FROM trades
    WHERE coalesce(price > 0, false) AND coalesce(quantity > 0, false) AND symbol IS NOT NULL
),
candles AS (
    SELECT symbol,
           timezone('UTC', date_trunc('minute', trade_ts AT TIME ZONE 'UTC')) AS minute,
           arg_min(price, (trade_ts, trade_id IS NOT NULL, trade_id, price)) AS open,
           max(price) AS high,
           min(price) AS low,
           arg_max(price, (trade_ts, trade_id IS NOT NULL, trade_id, price)) AS close,
           sum(quantity) AS volume,
           sum(notional) AS notional,
           count(*)::BIGINT AS trade_count
    FROM silver
    WHERE trade_ts IS NOT NULL
    GROUP BY ALL
)
SELECT minute, open, high, low, close, volume FROM candles WHERE symbol = 'ZEPQUSDZ' ORDER BY minute
