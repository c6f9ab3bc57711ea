-- Turnover per coin and day in USDZ, from the minute candles and the latest rates at each minute.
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
rates AS (
    SELECT symbol, minute, close FROM candles WHERE symbol IN ('KVRUSDZ', 'KVREURZ') AND isfinite(close)
),
pairs AS (
    SELECT *, regexp_extract(symbol, '(?s)^(.+)(USDZ|EURZ|KVR)\z', 1) AS base, regexp_extract(symbol, '(?s)^(.+)(USDZ|EURZ|KVR)\z', 2) AS quote
    FROM candles
),
rated AS (
    SELECT p.*, u.close AS in_usdz, e.close AS in_eurz
    FROM pairs p
    ASOF LEFT JOIN (SELECT minute, close FROM rates WHERE symbol = 'KVRUSDZ') u ON p.minute >= u.minute
    ASOF LEFT JOIN (SELECT minute, close FROM rates WHERE symbol = 'KVREURZ') e ON p.minute >= e.minute
),
converted AS (
    SELECT CASE WHEN quote = '' THEN symbol ELSE base END AS coin,
           CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN isfinite(notional)
                THEN notional * CASE quote WHEN 'USDZ' THEN 1.0::DOUBLE WHEN 'KVR' THEN in_usdz WHEN 'EURZ' THEN in_usdz / in_eurz END
           END AS value,
           trade_count
    FROM rated
)
SELECT coin, day, coalesce(sum(value), 0.0::DOUBLE) AS turnover,
       coalesce(sum(trade_count) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS priced_trades,
       coalesce(sum(trade_count) FILTER (WHERE value IS NULL), 0)::BIGINT AS unpriced_trades
FROM converted
GROUP BY ALL
