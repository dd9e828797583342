WITH clocked AS (
    SELECT *, max(ts) OVER (ORDER BY epoch_us(arrival_time)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM car_events
)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY ts, event_id) AS seq_no,
       event_id, ts, lon, lat, speed, throttle, engine_load
FROM clocked
WHERE clock IS NULL OR clock < ts + INTERVAL 30 SECONDS
