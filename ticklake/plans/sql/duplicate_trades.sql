-- Per symbol, silver trades whose (symbol, trade_id, trade_ts) occurs more than once.
WITH silver AS (
    SELECT symbol, trade_id, trade_ts
    FROM trades
    WHERE coalesce(price > 0, false) AND coalesce(quantity > 0, false) AND symbol IS NOT NULL
),
copies AS (
    SELECT symbol, trade_id, trade_ts, count(*) AS copies
    FROM silver
    WHERE trade_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT symbol, count(*)::BIGINT AS duplicated_trades, sum(copies - 1)::BIGINT AS extra_rows
FROM copies
GROUP BY symbol
