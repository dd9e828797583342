SELECT ride_id, 'ride' AS waiting, taxi_id, driver_id, start_time, NULL AS total_fare
FROM ride_events
WHERE is_start AND ride_id NOT IN (SELECT ride_id FROM fare_events)
UNION
SELECT ride_id, 'fare', taxi_id, driver_id, start_time, total_fare
FROM fare_events
WHERE ride_id NOT IN (SELECT ride_id FROM ride_events WHERE is_start)
