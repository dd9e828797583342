SELECT taxi_id, ride_id, is_start, if(is_start, start_time, end_time) AS event_time,
       if(is_start, start_lon, end_lon) AS lon, if(is_start, start_lat, end_lat) AS lat,
       passenger_cnt, driver_id
FROM ride_events
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY event_time DESC, is_start, ride_id DESC) = 1
