-- Candles at which the 7-candle average crosses the 25-candle one.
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
scaled AS (
    SELECT *, TRY_CAST(round(close * 100000000) AS HUGEINT) AS close_e8 FROM candles
),
moving AS (
    SELECT symbol, minute, close,
           ((2 * sum(close_e8) OVER w7 + count(close_e8) OVER w7 * 1000000)
             // (2 * count(close_e8) OVER w7 * 1000000))::DOUBLE / 100 AS ma_7,
           ((2 * sum(close_e8) OVER w25 + count(close_e8) OVER w25 * 1000000)
             // (2 * count(close_e8) OVER w25 * 1000000))::DOUBLE / 100 AS ma_25,
           count(*) FILTER (WHERE NOT isfinite(close)) OVER w25 AS unsound
    FROM scaled
    WINDOW w7 AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w25 AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
),
sides AS (
    SELECT *, ma_7 > ma_25 AS above, lag(ma_7 > ma_25) OVER (PARTITION BY symbol ORDER BY minute) AS before
    FROM moving
    WHERE unsound = 0 AND ma_7 <> ma_25
)
SELECT symbol, minute, CASE WHEN above THEN 'buy' ELSE 'sell' END AS signal, close, ma_7, ma_25
FROM sides
WHERE above <> before
