SELECT driver_id,
       row_number() OVER (PARTITION BY driver_id ORDER BY arrival_time, ride_id, is_start DESC)
           AS running_count,
       ride_id, is_start, arrival_time
FROM ride_events
