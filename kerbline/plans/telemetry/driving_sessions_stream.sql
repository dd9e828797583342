WITH readings AS (
    SELECT car_id, ts, if(isfinite(speed), speed, 0)::DOUBLE AS speed,
           if(isfinite(throttle), throttle, 0)::DOUBLE AS throttle
    FROM car_events
    WHERE arrival_time <= ts + INTERVAL 30 SECONDS
), spaced AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY car_id ORDER BY ts) + INTERVAL 15 SECONDS AS opens
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY car_id ORDER BY ts) AS session FROM spaced
)
SELECT car_id, min(ts) AS start_time, count(*) AS event_count, trunc(max(speed))::INT AS max_speed,
       stddev_pop(throttle) AS erraticness,
       CASE WHEN erraticness < 2.5 THEN 'calm' WHEN erraticness < 5 THEN 'busy' ELSE 'crazy' END
           AS style
FROM numbered
GROUP BY car_id, session
