WITH readings AS (
    SELECT car_id, ts, if(isfinite(speed), speed, 0)::DOUBLE AS speed,
           if(isfinite(throttle), throttle, 0)::DOUBLE AS throttle
    FROM (SELECT DISTINCT * FROM car_events)
), spaced AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY car_id ORDER BY ts) + INTERVAL 15 SECONDS AS opens
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY car_id ORDER BY ts) AS session FROM spaced
), sessions AS (
    SELECT car_id, count(*) AS events, stddev_pop(throttle) AS spread, max(speed) AS speed,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS micros
    FROM numbered
    GROUP BY car_id, session
)
SELECT car_id, sum(events)::BIGINT AS event_count, count(*) FILTER (spread < 2.5) AS calm_sessions,
       count(*) FILTER (spread >= 2.5 AND spread < 5) AS busy_sessions,
       count(*) FILTER (spread >= 5) AS crazy_sessions,
       sum(micros) / 1e6 AS session_seconds, trunc(max(speed))::INT AS max_speed
FROM sessions
GROUP BY car_id
