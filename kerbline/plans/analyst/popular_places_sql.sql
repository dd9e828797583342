WITH located AS (
    SELECT is_start, floor((74.05 - abs(if(is_start, start_lon, end_lon)::DOUBLE)) / 0.0014) AS x,
           floor((41 - if(is_start, start_lat, end_lat)::DOUBLE) / 0.00125) AS y,
           300 * (floor(epoch_us(if(is_start, start_time, end_time)) / 3e8) + unnest([1, 2, 3]))
               AS closes
    FROM ride_events
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
      AND arrival_time <= if(is_start, start_time, end_time) + INTERVAL 60 SECONDS
)
SELECT (x + 250 * y)::INT AS cell, to_timestamp(closes - 900) AS window_start,
       to_timestamp(closes) AS window_end, is_start,
       (-(74.05 - 0.0014 * x - 0.0007))::FLOAT AS lon, (41 - 0.00125 * y - 0.000625)::FLOAT AS lat,
       count(*) AS event_count
FROM located
GROUP BY x, y, closes, is_start
HAVING count(*) > 20
