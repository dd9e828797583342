WITH RECURSIVE ends AS (
    SELECT DISTINCT ride_id, passenger_cnt,
           floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)::INT AS x1,
           floor((41 - start_lat::DOUBLE) / 0.00125)::INT AS y1,
           floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)::INT AS x2,
           floor((41 - end_lat::DOUBLE) / 0.00125)::INT AS y2
    FROM ride_events
    WHERE NOT is_start
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
), walk AS (
    SELECT ride_id, passenger_cnt, if(x1 <= x2, x1 + 250 * y1, x2 + 250 * y2) AS origin,
           sign(if(x1 <= x2, y2 - y1, y1 - y2))::INT AS heading,
           abs(x2 - x1) AS dx, abs(y2 - y1) AS dy, 0 AS i, 0 AS j, 0 AS step
    FROM ends
    UNION ALL
    SELECT ride_id, passenger_cnt, origin, heading, dx, dy,
           i + (e <= dx)::INT, j + (e > -dx)::INT, step + 1
    FROM (SELECT *, 10 * ((2 * i + 1) * dy - (2 * j + 1) * dx) AS e FROM walk)
    WHERE i < dx OR j < dy
)
SELECT origin + i + 250 * heading * j AS cell, count(*) AS ride_count,
       sum(passenger_cnt)::BIGINT AS passengers
FROM walk
GROUP BY cell
