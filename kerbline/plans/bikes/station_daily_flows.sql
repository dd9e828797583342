WITH sides AS (
    SELECT trip_id, start_terminal AS station_id, start_date::DATE AS flow_date, -1 AS change
    FROM bike_trips
    UNION
    SELECT trip_id, end_terminal, end_date::DATE, 1 FROM bike_trips
)
SELECT station_id, flow_date, landmark,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       (sum(sum(change)) OVER (PARTITION BY station_id ORDER BY flow_date))::BIGINT AS net_so_far
FROM sides JOIN bike_stations USING (station_id)
WHERE flow_date IS NOT NULL
GROUP BY station_id, flow_date, landmark
