-- Top-level keys of the landed JSON objects with the kind of their non-null values.
WITH lines AS (
    SELECT value FROM tick_lines WHERE regexp_matches(value, '\S')
),
objects AS (
    SELECT value::JSON AS j FROM lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
members AS (
    SELECT unnest(map_entries(j::MAP(VARCHAR, JSON)), recursive := true) FROM objects
),
kinds AS (
    SELECT key AS field,
           CASE json_type(value)
               WHEN 'BOOLEAN' THEN 1
               WHEN 'BIGINT' THEN 2
               WHEN 'UBIGINT' THEN 2
               WHEN 'DOUBLE' THEN 4
               WHEN 'VARCHAR' THEN 8
               WHEN 'ARRAY' THEN 16
               WHEN 'OBJECT' THEN 32
               ELSE 0
           END AS kind
    FROM members
),
folded AS (
    SELECT field, bit_or(kind) AS kinds FROM kinds GROUP BY field
)
SELECT field,
       CASE kinds
           WHEN 0 THEN 'null'
           WHEN 6 THEN 'number'
           WHEN 1 THEN 'boolean'
           WHEN 2 THEN 'integer'
           WHEN 4 THEN 'number'
           WHEN 8 THEN 'string'
           WHEN 16 THEN 'array'
           WHEN 32 THEN 'object'
           ELSE 'mixed'
       END AS json_type
FROM folded
