WITH measured AS (
    SELECT DISTINCT ride_id,
           110.25 * sqrt(pow(start_lat::DOUBLE - end_lat::DOUBLE, 2)
               + pow((start_lon::DOUBLE - end_lon::DOUBLE) * cos(end_lat::DOUBLE), 2)) AS km,
           179 + if(start_lon = end_lon AND start_lat = end_lat, 0, trunc(degrees(atan2(
               start_lat::DOUBLE - end_lat::DOUBLE,
               (start_lon::DOUBLE - end_lon::DOUBLE) * cos(end_lat::DOUBLE))))) AS angle
    FROM ride_events
    WHERE NOT is_start
      AND isfinite(start_lon) AND isfinite(start_lat) AND isfinite(end_lon) AND isfinite(end_lat)
)
SELECT DISTINCT ride_id, km, angle::INT AS angle, trunc(angle / 45)::INT AS direction_bucket,
       (floor(epoch_us(end_time) / 1000) - floor(epoch_us(start_time) / 1000))::BIGINT
           AS duration_millis,
       duration_millis / 60000 AS duration_minutes
FROM ride_events LEFT JOIN measured USING (ride_id)
WHERE NOT is_start
