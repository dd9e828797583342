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
    WHERE NOT is_start
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
), scored AS (
    SELECT end_date,
           if(count(*) OVER earlier >= 2,
              km * sum(km * t) OVER earlier / nullif(sum(km * km) OVER earlier, 0) - t, NULL) AS miss
    FROM (SELECT *, (end_time AT TIME ZONE 'UTC')::DATE AS end_date FROM observed)
    WINDOW earlier AS (PARTITION BY cell, direction_bucket ORDER BY end_date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT end_date, count(*) AS ride_count, count(miss) AS scored_count,
       avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error
FROM scored
GROUP BY end_date
