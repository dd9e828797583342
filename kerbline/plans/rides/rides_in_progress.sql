WITH minutes AS (
    SELECT *, unnest(range(date_trunc('minute', start_time), end_time, INTERVAL 1 MINUTE)) AS at_time
    FROM (SELECT DISTINCT * FROM ride_events)
    WHERE NOT is_start AND end_time > start_time AND end_time <= start_time + INTERVAL 24 HOURS
)
SELECT at_time, count(*) AS ride_count, sum(passenger_cnt)::BIGINT AS passengers
FROM minutes
WHERE at_time >= start_time
GROUP BY at_time
