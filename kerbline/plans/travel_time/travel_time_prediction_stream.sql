WITH observed AS (
    SELECT DISTINCT ride_id, is_start, start_time, end_time,
           (floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - end_lat::DOUBLE) / 0.00125))::INT AS cell,
           trunc((179 + if(start_lon = end_lon AND start_lat = end_lat, 0, trunc(degrees(atan2(
               start_lat::DOUBLE - end_lat::DOUBLE,
               (start_lon::DOUBLE - end_lon::DOUBLE) * cos(end_lat::DOUBLE)))))) / 45)::INT
               AS direction_bucket,
           110.25 * sqrt(pow(start_lat::DOUBLE - end_lat::DOUBLE, 2)
               + pow((start_lon::DOUBLE - end_lon::DOUBLE) * cos(end_lat::DOUBLE), 2)) AS km,
           (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS t
    FROM ride_events
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT s.ride_id, count(e.ride_id) AS sample_count,
       if(sample_count >= 2, s.km * (sum(e.km * e.t) / nullif(sum(e.km * e.km), 0)), NULL)
           AS estimate,
       coalesce(trunc(estimate), -1)::BIGINT AS predicted_minutes
FROM observed AS s
LEFT JOIN (SELECT * FROM observed WHERE NOT is_start) AS e
  ON e.cell = s.cell AND e.direction_bucket = s.direction_bucket AND e.end_time < s.start_time
WHERE s.is_start
GROUP BY s.ride_id, s.km
