-- Watched trade-event payloads numbered in receive order.
WITH payloads AS (
    SELECT msg_id, received_at,
           CASE WHEN json_valid(msg) AND json_type(msg) = 'OBJECT'
                     AND json_type(msg, '$.data') IS NOT NULL AND json_type(msg, '$.data') <> 'NULL'
                THEN json_extract(msg, '$.data')::VARCHAR
                ELSE msg END AS payload
    FROM feed_messages
),
events AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
    FROM payloads
)
SELECT row_number() OVER (ORDER BY received_at, msg_id)::BIGINT AS line_no, payload
FROM events
WHERE json_type(j, '$.e') = 'VARCHAR' AND (j->>'$.e') = 'trade'
  AND json_type(j, '$.s') = 'VARCHAR'
  AND lower(j->>'$.s') IN (SELECT lower(symbol) FROM watchlist WHERE list_name = 'default')
