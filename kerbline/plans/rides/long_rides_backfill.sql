SELECT DISTINCT ride_id, taxi_id, driver_id, start_time, start_lon, start_lat, passenger_cnt
FROM ride_events AS s
WHERE is_start AND NOT EXISTS (
    SELECT 1 FROM ride_events AS e
    WHERE e.ride_id = s.ride_id AND NOT e.is_start AND e.end_time <= s.start_time + INTERVAL 2 HOURS
)
