WITH ids AS (SELECT ride_id FROM ride_events UNION SELECT ride_id FROM fare_events)
SELECT ride_id, 'no_start' AS finding FROM ids
    WHERE ride_id NOT IN (SELECT ride_id FROM ride_events WHERE is_start)
UNION SELECT ride_id, 'no_end' FROM ids
    WHERE ride_id NOT IN (SELECT ride_id FROM ride_events WHERE NOT is_start)
UNION SELECT ride_id, 'no_fare' FROM ids WHERE ride_id NOT IN (SELECT ride_id FROM fare_events)
UNION SELECT ride_id, 'repeated' FROM ride_events GROUP BY ride_id, is_start HAVING count(*) > 1
UNION SELECT ride_id, 'repeated' FROM fare_events GROUP BY ride_id HAVING count(*) > 1
UNION SELECT ride_id, 'late' FROM ride_events
    WHERE arrival_time > if(is_start, start_time, end_time) + INTERVAL 60 SECONDS
UNION SELECT ride_id, 'late' FROM fare_events WHERE arrival_time > start_time + INTERVAL 60 SECONDS
UNION SELECT ride_id, 'outside_box' FROM ride_events
    WHERE (start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41) IS NOT TRUE
UNION SELECT ride_id, 'negative_duration' FROM ride_events
    WHERE NOT is_start AND end_time < start_time
UNION SELECT ride_id, 'fare_time_off' FROM ride_events AS r JOIN fare_events AS f USING (ride_id)
    WHERE is_start AND abs(epoch_us(r.start_time) - epoch_us(f.start_time)) > 60000000
