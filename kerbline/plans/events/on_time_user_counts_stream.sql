WITH clocked AS (
    SELECT *, max(ts) OVER (ORDER BY epoch_us(arrival_time)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
           date_trunc('second', ts) + INTERVAL 1 SECOND AS window_end
    FROM user_events
)
SELECT user_id, window_end, count(*) AS event_count
FROM clocked
WHERE clock IS NULL OR clock < window_end
GROUP BY ALL
