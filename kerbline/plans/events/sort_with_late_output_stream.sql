WITH clocked AS (
    SELECT *, max(ts) OVER (ORDER BY epoch_us(arrival_time)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM user_events
)
SELECT event_id, ts, if(clock >= ts + INTERVAL 500 MILLISECONDS, 'LATE', 'ON_TIME') AS status,
       if(status = 'LATE', NULL, row_number() OVER (PARTITION BY status ORDER BY ts, event_id))
           AS seq_no
FROM clocked
