SELECT ride_id,
       concat_ws(',', ride_id, taxi_id, driver_id,
                 strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
                 coalesce(payment_type, ''), coalesce(tip::VARCHAR, ''),
                 coalesce(tolls::VARCHAR, ''), coalesce(total_fare::VARCHAR, '')) AS message
FROM fare_events
WHERE NOT regexp_matches(coalesce(payment_type, ''), '[,\r\n]')
