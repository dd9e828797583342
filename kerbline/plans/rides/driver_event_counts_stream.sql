SELECT driver_id, count(*) AS event_count
FROM ride_events
GROUP BY driver_id
