SELECT DISTINCT ride_id, r.taxi_id, r.driver_id, r.start_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt,
       f.start_time AS fare_time, payment_type, tip, tolls, total_fare
FROM ride_events AS r JOIN fare_events AS f USING (ride_id)
WHERE is_start
