WITH located AS MATERIALIZED (
    SELECT * FROM bike_stations WHERE isfinite(lat) AND isfinite(lon)
)
SELECT bike_id, count(*) AS trip_count, sum(coalesce(duration, 0))::BIGINT AS total_duration,
       count(*) FILTER (duration > 10800) AS long_trip_count,
       sum(if(a.lat IS NULL OR b.lat IS NULL, 0,
           2 * 6372.795 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))
       )) AS total_km,
       row_number() OVER (ORDER BY total_duration DESC, bike_id DESC) AS place
FROM (SELECT DISTINCT * FROM bike_trips WHERE bike_id IS NOT NULL)
LEFT JOIN located AS a ON a.station_id = start_terminal
LEFT JOIN located AS b ON b.station_id = end_terminal
GROUP BY bike_id
