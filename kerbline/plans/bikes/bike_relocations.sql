WITH chained AS (
    SELECT bike_id, start_terminal AS to_terminal,
           lag(end_terminal) OVER (PARTITION BY bike_id ORDER BY start_date, trip_id) AS from_terminal
    FROM (SELECT DISTINCT * FROM bike_trips WHERE bike_id IS NOT NULL)
)
SELECT from_terminal, to_terminal, count(*) AS relocation_count, count(DISTINCT bike_id) AS bike_count
FROM chained
WHERE from_terminal <> to_terminal
GROUP BY ALL
