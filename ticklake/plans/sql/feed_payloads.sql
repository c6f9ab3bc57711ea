-- Each feed message's data member when it is a JSON object with non-null data, else the message.
SELECT msg_id, received_at,
       CASE WHEN json_valid(msg) AND json_type(msg) = 'OBJECT'
                 AND json_type(msg, '$.data') IS NOT NULL AND json_type(msg, '$.data') <> 'NULL'
            THEN json_extract(msg, '$.data')::VARCHAR
            ELSE msg END AS payload
FROM feed_messages
