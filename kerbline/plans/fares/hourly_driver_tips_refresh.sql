SELECT to_timestamp(floor(epoch_us(start_time) / 36e8) * 3600 + 3600) AS window_end,
       driver_id, count(*) AS fare_count, sum(coalesce(tip, 0))::DOUBLE AS tips
FROM (SELECT DISTINCT * FROM fare_events)
GROUP BY ALL
