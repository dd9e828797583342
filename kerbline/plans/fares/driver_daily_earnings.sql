SELECT r.driver_id, (r.start_time AT TIME ZONE 'UTC')::DATE AS ride_date,
       count(*) AS ride_count, count(*) - count(f.ride_id) AS unpaid_count,
       sum(epoch_us(r.end_time) - epoch_us(r.start_time)) / 6e7 AS occupied_minutes,
       sum(coalesce(total_fare, 0))::DOUBLE AS takings, sum(coalesce(tip, 0))::DOUBLE AS tips,
       60 * takings / occupied_minutes AS takings_per_hour
FROM (SELECT DISTINCT * FROM ride_events WHERE NOT is_start AND end_time > start_time) AS r
LEFT JOIN (SELECT DISTINCT * FROM fare_events) AS f ON f.ride_id = r.ride_id
GROUP BY r.driver_id, ride_date
