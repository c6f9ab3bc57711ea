-- Daily open, high, low, close, volume and trade count.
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
),
daily AS (
    SELECT symbol,
           CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day,
           arg_min(open, minute) AS day_open,
           max(high) AS day_high,
           min(low) AS day_low,
           arg_max(close, minute) AS day_close,
           sum(volume) AS day_volume,
           sum(notional) / sum(volume) AS vwap,
           stddev_samp(close) AS minute_close_volatility,
           sum(trade_count)::BIGINT AS day_trade_count
    FROM candles
    GROUP BY ALL
),
summary AS (
    SELECT symbol, day, day_open, day_high, day_low, day_close, day_volume, vwap,
           minute_close_volatility, day_trade_count,
           round((day_close - day_open) / day_open * 100, 4) AS day_return_pct
    FROM daily
)
SELECT symbol, day, day_open, day_high, day_low, day_close, day_volume, day_trade_count FROM summary
