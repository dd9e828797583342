WITH options AS (
    SELECT trade_id, greatest(t.arrival_time, u.arrival_time) AS known_at,
           u.ts, update_id, customer_info
    FROM trades AS t JOIN customer_updates AS u ON u.customer_id = t.customer_id AND u.ts <= t.ts
    UNION ALL
    SELECT trade_id, arrival_time, NULL, NULL, NULL FROM trades
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ts NULLS FIRST, update_id) AS merit
    FROM options
), best AS (
    SELECT * FROM ranked QUALIFY merit = max(merit) OVER (PARTITION BY trade_id ORDER BY known_at)
)
SELECT trade_id, (row_number() OVER (PARTITION BY trade_id ORDER BY known_at) - 1)::INT AS revision,
       known_at, update_id, customer_info
FROM best
