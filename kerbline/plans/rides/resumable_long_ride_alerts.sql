WITH kept AS (
    SELECT * FROM ride_events
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT DISTINCT ride_id, taxi_id, driver_id, start_time, start_lon, start_lat, passenger_cnt
FROM kept AS s
WHERE is_start AND NOT EXISTS (
    SELECT 1 FROM kept AS e
    WHERE e.ride_id = s.ride_id AND NOT e.is_start AND e.end_time <= s.start_time + INTERVAL 2 HOURS
)
