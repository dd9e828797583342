SELECT trade_id, t.customer_id, t.ts AS trade_ts, trade_info,
       update_id, u.ts AS customer_ts, customer_info
FROM trades AS t
LEFT JOIN customer_updates AS u
  ON u.customer_id = t.customer_id AND u.ts <= t.ts
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY u.ts DESC, update_id DESC) = 1
