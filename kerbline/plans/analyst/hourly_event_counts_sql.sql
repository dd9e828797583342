SELECT to_timestamp(floor(epoch_us(event_time) / 36e8) * 3600) AS window_start,
       is_start, count(*) AS event_count
FROM (SELECT *, if(is_start, start_time, end_time) AS event_time FROM ride_events)
WHERE arrival_time <= event_time + INTERVAL 60 SECONDS
GROUP BY ALL
