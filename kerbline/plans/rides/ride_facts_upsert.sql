SELECT ride_id, s.taxi_id IS NOT NULL AS has_start, e.taxi_id IS NOT NULL AS has_end,
       f.taxi_id IS NOT NULL AS has_fare,
       coalesce(s.taxi_id, e.taxi_id, f.taxi_id) AS taxi_id,
       coalesce(s.driver_id, e.driver_id, f.driver_id) AS driver_id,
       coalesce(s.start_time, e.start_time, f.start_time) AS start_time,
       e.end_time, f.payment_type, f.tip, f.total_fare
FROM (SELECT DISTINCT * FROM ride_events WHERE is_start) AS s
FULL JOIN (SELECT DISTINCT * FROM ride_events WHERE NOT is_start) AS e USING (ride_id)
FULL JOIN (SELECT DISTINCT * FROM fare_events) AS f USING (ride_id)
