-- Passed and failed rows per quality rule, each rule counted on its own.
SELECT 'valid_price' AS rule, count(*) FILTER (WHERE coalesce(price > 0, false))::BIGINT AS passed,
       count(*) FILTER (WHERE NOT coalesce(price > 0, false))::BIGINT AS failed FROM trades
UNION ALL
SELECT 'valid_quantity', count(*) FILTER (WHERE coalesce(quantity > 0, false))::BIGINT,
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, false))::BIGINT FROM trades
UNION ALL
SELECT 'has_symbol', count(*) FILTER (WHERE symbol IS NOT NULL)::BIGINT,
       count(*) FILTER (WHERE symbol IS NULL)::BIGINT FROM trades
