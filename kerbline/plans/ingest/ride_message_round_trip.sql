SELECT ride_id, is_start,
       date_trunc('second', start_time) AS start_time, date_trunc('second', end_time) AS end_time,
       if(isfinite(start_lon), start_lon, 0) AS start_lon,
       if(isfinite(start_lat), start_lat, 0) AS start_lat,
       if(isfinite(end_lon), end_lon, 0) AS end_lon,
       if(isfinite(end_lat), end_lat, 0) AS end_lat,
       passenger_cnt, taxi_id, driver_id,
       concat_ws(',', ride_id, if(is_start, 'START', 'END'),
           strftime(if(is_start, start_time, end_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
           strftime(if(is_start, end_time, start_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
       ) AS message_head
FROM ride_events
