WITH readings AS (
    SELECT car_id, ts, if(isfinite(speed), speed, 0)::DOUBLE AS speed,
           if(isfinite(throttle), throttle, 0)::DOUBLE AS throttle
    FROM car_events
), counted AS (
    SELECT *, count(*) FILTER (speed = 0) OVER (PARTITION BY car_id ORDER BY ts) AS stops_so_far,
           count(*) FILTER (speed = 0) OVER (PARTITION BY car_id, ts) AS stops_now,
           count(*) FILTER (speed = 0) OVER (PARTITION BY car_id) AS stops
    FROM readings
)
SELECT car_id, min(ts) AS start_time, count(*) AS event_count, trunc(max(speed))::INT AS max_speed,
       stddev_pop(throttle) AS erraticness,
       CASE WHEN erraticness < 2.5 THEN 'calm' WHEN erraticness < 5 THEN 'busy' ELSE 'crazy' END
           AS style
FROM counted
WHERE stops_now = 0 AND stops_so_far < stops
GROUP BY car_id, stops_so_far
