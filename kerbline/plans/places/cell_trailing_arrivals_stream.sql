SELECT '50801' AS cell, end_time AS event_time,
       count(*) OVER (ORDER BY epoch_us(end_time) RANGE 600000000 PRECEDING) AS arrivals
FROM ride_events
WHERE NOT is_start AND arrival_time <= end_time + INTERVAL 60 SECONDS
  AND floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)
      + 250 * floor((41 - end_lat::DOUBLE) / 0.00125) = 50801
