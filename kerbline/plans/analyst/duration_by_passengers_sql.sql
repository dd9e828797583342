SELECT passenger_cnt, count(*) AS ride_count,
       avg(floor(epoch_us(end_time) / 1000) - floor(epoch_us(start_time) / 1000)) AS mean_millis
FROM ride_events
WHERE NOT is_start
GROUP BY passenger_cnt
