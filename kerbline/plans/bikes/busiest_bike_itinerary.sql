WITH trips AS (SELECT DISTINCT * FROM bike_trips WHERE bike_id IS NOT NULL)
SELECT trip_id, bike_id, row_number() OVER turns AS step, start_date, start_terminal,
       end_date, end_terminal, duration,
       (sum(coalesce(duration, 0)) OVER turns)::BIGINT AS seconds_so_far
FROM trips
WHERE bike_id = (SELECT bike_id FROM trips GROUP BY bike_id
                 ORDER BY sum(coalesce(duration, 0)) DESC, bike_id DESC LIMIT 1)
WINDOW turns AS (ORDER BY start_date, trip_id)
