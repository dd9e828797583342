SELECT to_timestamp(floor(epoch_us(start_time) / 36e8) * 3600) AS window_start,
       payment_type, count(*) AS fare_count, sum(coalesce(tip, 0))::DOUBLE AS tips,
       sum(coalesce(tolls, 0))::DOUBLE AS tolls, sum(coalesce(total_fare, 0))::DOUBLE AS total
FROM fare_events
WHERE arrival_time <= start_time + INTERVAL 60 SECONDS
GROUP BY ALL
