WITH matched AS (
    SELECT ride_id, 'matched' AS status, r.driver_id, r.start_time AS ride_time,
           f.start_time AS fare_time, total_fare
    FROM ride_events AS r JOIN fare_events AS f USING (ride_id)
    WHERE is_start AND abs(epoch_us(r.start_time) - epoch_us(f.start_time)) <= 60000000
      AND r.arrival_time <= r.start_time + INTERVAL 60 SECONDS
      AND f.arrival_time <= f.start_time + INTERVAL 60 SECONDS
)
SELECT * FROM matched
UNION
SELECT ride_id, 'unmatched_ride', driver_id, start_time, NULL, NULL
FROM ride_events ANTI JOIN matched USING (ride_id)
WHERE is_start
UNION
SELECT ride_id, 'unmatched_fare', driver_id, NULL, start_time, total_fare
FROM fare_events ANTI JOIN matched USING (ride_id)
