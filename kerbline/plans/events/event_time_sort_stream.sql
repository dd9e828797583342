WITH clocked AS (
    SELECT *, max(ts) OVER (ORDER BY epoch_us(arrival_time)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM user_events
)
SELECT event_id, ts, row_number() OVER (ORDER BY ts, event_id) AS seq_no
FROM clocked
WHERE clock IS NULL OR clock < ts + INTERVAL 1 SECOND
