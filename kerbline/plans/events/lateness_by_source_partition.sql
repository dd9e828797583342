WITH clocked AS (
    SELECT *, max(ts) OVER (ORDER BY epoch_us(arrival_time)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
           max(ts) OVER (PARTITION BY source_partition ORDER BY epoch_us(arrival_time)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_clock,
           date_trunc('second', ts) + INTERVAL 1 SECOND AS window_end
    FROM user_events
)
SELECT source_partition, delay_ms, count(*) AS event_count,
       count(*) FILTER (clock >= window_end + to_milliseconds(delay_ms)) AS late_shared,
       count(*) FILTER (own_clock >= window_end + to_milliseconds(delay_ms)) AS late_own
FROM (SELECT *, unnest([0, 200, 500, 1000, 5000]) AS delay_ms FROM clocked)
GROUP BY ALL
