WITH paired AS (
    SELECT *, lag(ride_id) OVER turns AS previous_ride_id, lag(end_time) OVER turns AS left_time,
           lag(driver_id) OVER turns AS left_driver,
           lag(end_lon) OVER turns AS left_lon, lag(end_lat) OVER turns AS left_lat
    FROM (SELECT DISTINCT * FROM ride_events WHERE NOT is_start)
    WINDOW turns AS (PARTITION BY taxi_id ORDER BY start_time, ride_id)
)
SELECT ride_id, taxi_id, previous_ride_id,
       (epoch_us(start_time) - epoch_us(left_time)) / 1e6 AS idle_seconds,
       driver_id <> left_driver AS driver_changed,
       CASE WHEN left_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND left_lat::DOUBLE BETWEEN 40.5 AND 41
             AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
            THEN 110.25 * sqrt(pow(left_lat::DOUBLE - start_lat::DOUBLE, 2)
                 + pow((left_lon::DOUBLE - start_lon::DOUBLE) * cos(start_lat::DOUBLE), 2))
       END AS empty_km
FROM paired
WHERE previous_ride_id IS NOT NULL
