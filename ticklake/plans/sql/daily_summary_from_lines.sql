-- Daily summary over the candles of all landed lines.
WITH lines AS (
    SELECT file_path, line_no, landed_at, value FROM tick_lines WHERE regexp_matches(value, '\S')
),
docs AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM lines
),
raw_fields AS (
    SELECT coalesce(CASE WHEN json_type(j, '$.s') = 'VARCHAR' THEN j->>'$.s' END, CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j->>'$.symbol' END) AS symbol,
           coalesce(CASE WHEN json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.t' AS BIGINT) WHEN json_type(j, '$.t') = 'VARCHAR' AND regexp_full_match(trim(j->>'$.t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(j->>'$.t') AS BIGINT) END, CASE WHEN json_type(j, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.trade_id' AS BIGINT) WHEN json_type(j, '$.trade_id') = 'VARCHAR' AND regexp_full_match(trim(j->>'$.trade_id'), '[+-]?[0-9]+') THEN TRY_CAST(trim(j->>'$.trade_id') AS BIGINT) END) AS trade_id,
           coalesce(CASE WHEN json_type(j, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.p' AS DOUBLE) WHEN json_type(j, '$.p') = 'VARCHAR' THEN TRY_CAST(trim(j->>'$.p') AS DOUBLE) END, CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.price' AS DOUBLE) WHEN json_type(j, '$.price') = 'VARCHAR' THEN TRY_CAST(trim(j->>'$.price') AS DOUBLE) END) AS price,
           coalesce(CASE WHEN json_type(j, '$.q') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.q' AS DOUBLE) WHEN json_type(j, '$.q') = 'VARCHAR' THEN TRY_CAST(trim(j->>'$.q') AS DOUBLE) END, CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.quantity' AS DOUBLE) WHEN json_type(j, '$.quantity') = 'VARCHAR' THEN TRY_CAST(trim(j->>'$.quantity') AS DOUBLE) END) AS quantity,
           coalesce(CASE WHEN json_type(j, '$.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.T' AS BIGINT) END, CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.trade_time' AS BIGINT) END) AS trade_time,
           coalesce(CASE WHEN json_type(j, '$.m') = 'BOOLEAN' THEN (j->>'$.m') = 'true' WHEN json_type(j, '$.m') = 'VARCHAR' AND (j->>'$.m') IN ('true', 'false') THEN (j->>'$.m') = 'true' END, CASE WHEN json_type(j, '$.is_buyer_maker') = 'BOOLEAN' THEN (j->>'$.is_buyer_maker') = 'true' WHEN json_type(j, '$.is_buyer_maker') = 'VARCHAR' AND (j->>'$.is_buyer_maker') IN ('true', 'false') THEN (j->>'$.is_buyer_maker') = 'true' END) AS is_buyer_maker
    FROM docs
),
parsed AS (
    SELECT symbol, trade_id, price, quantity,
           CASE WHEN trade_time BETWEEN -62135596800000 AND 253402300799999
                THEN timezone('UTC', make_timestamp(trade_time * 1000)) END AS trade_ts,
           is_buyer_maker
    FROM raw_fields
),
silver AS (
    SELECT symbol, trade_id, price, quantity, trade_ts, is_buyer_maker, price * quantity AS notional
    FROM parsed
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
)
SELECT *, round((day_close - day_open) / day_open * 100, 4) AS day_return_pct FROM daily
