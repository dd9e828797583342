WITH located AS MATERIALIZED (
    SELECT * FROM bike_stations WHERE isfinite(lat) AND isfinite(lon)
)
SELECT a.station_id AS from_id, b.station_id AS to_id, a.name AS from_name, b.name AS to_name,
       2 * 6372.795 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))
           AS km
FROM located AS a, located AS b
