WITH rides AS (
    SELECT DISTINCT ride_id, passenger_cnt, epoch_us(end_time) - epoch_us(start_time) AS micros,
           (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INT AS start_cell,
           (floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - end_lat::DOUBLE) / 0.00125))::INT AS end_cell
    FROM ride_events
    WHERE NOT is_start
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT start_cell, end_cell, count(*) AS ride_count, sum(passenger_cnt)::BIGINT AS passengers,
       median(micros / 6e7) AS median_minutes, avg(total_fare) AS mean_fare
FROM rides LEFT JOIN (SELECT DISTINCT * FROM fare_events) USING (ride_id)
GROUP BY ALL
