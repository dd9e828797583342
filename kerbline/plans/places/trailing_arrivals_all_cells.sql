WITH dropoffs AS (
    SELECT DISTINCT ride_id, end_time,
           (floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - end_lat::DOUBLE) / 0.00125))::INT AS cell
    FROM ride_events
    WHERE NOT is_start
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT ride_id, cell, end_time,
       count(*) OVER (PARTITION BY cell ORDER BY epoch_us(end_time) RANGE 600000000 PRECEDING)
           AS arrivals
FROM dropoffs
