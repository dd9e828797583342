WITH activity AS (
    SELECT end_time AS event_time, NULL AS total_fare,
           110.25 * sqrt(pow(start_lat::DOUBLE - end_lat::DOUBLE, 2)
               + pow((start_lon::DOUBLE - end_lon::DOUBLE) * cos(end_lat::DOUBLE), 2)) AS distance
    FROM ride_events
    WHERE NOT is_start AND arrival_time <= end_time + INTERVAL 60 SECONDS
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
    UNION ALL
    SELECT start_time, total_fare, NULL
    FROM fare_events
    WHERE arrival_time <= start_time + INTERVAL 60 SECONDS
)
SELECT to_timestamp(floor(epoch_us(event_time) / 36e8) * 3600) AS window_start,
       count(distance) AS ride_count, coalesce(sum(distance), 0) AS km,
       coalesce(sum(total_fare), 0)::DOUBLE AS takings
FROM activity
GROUP BY ALL
