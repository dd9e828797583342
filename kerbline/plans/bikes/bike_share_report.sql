WITH bike_trip AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) = 11
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[5] SIMILAR TO '-?\d{1,18}'
               AND f[8] SIMILAR TO '-?\d{1,18}'
               AND f[9] SIMILAR TO '-?\d{1,18}'
               AND f[2] SIMILAR TO '-?\d{1,9}'
               AND f[3] SIMILAR TO '\d{4}-\d\d-\d\d \d\d?:\d\d?'
               AND try_strptime(f[3], '%Y-%m-%d %H:%M') IS NOT NULL
               AND f[6] SIMILAR TO '\d{4}-\d\d-\d\d \d\d?:\d\d?'
               AND try_strptime(f[6], '%Y-%m-%d %H:%M') IS NOT NULL, false) AS ok
    FROM feed_lines
    WHERE feed = 'bike_trip'
), bike_station AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) >= 7
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[3] SIMILAR TO '-?\d{1,9}(\.\d+)?'
               AND f[4] SIMILAR TO '-?\d{1,9}(\.\d+)?'
               AND f[5] SIMILAR TO '-?\d{1,9}', false) AS ok
    FROM feed_lines
    WHERE feed = 'bike_station'
), trips AS MATERIALIZED (
    SELECT f[1]::BIGINT AS id, f[2]::INT AS duration, f[5]::BIGINT AS origin, f[8]::BIGINT AS goal,
           f[9]::BIGINT AS bike
    FROM bike_trip WHERE ok
), stations AS MATERIALIZED (
    SELECT f[1]::BIGINT AS id, f[3]::DOUBLE AS lat, f[4]::DOUBLE AS lon FROM bike_station WHERE ok
), busiest AS (
    SELECT bike, sum(duration) AS total FROM trips GROUP BY bike ORDER BY total DESC, bike DESC LIMIT 1
), farthest AS (
    SELECT a.id, b.id AS other_id,
           2 * 6372.795 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))
               AS km
    FROM stations AS a JOIN stations AS b ON a.id > b.id
    ORDER BY km DESC, a.id DESC, b.id DESC
    LIMIT 1
)
SELECT 'farthest_stations' AS report, id, other_id, km AS value FROM farthest
UNION ALL SELECT 'start_join', NULL, NULL, count(*) FROM trips JOIN stations ON stations.id = origin
UNION ALL SELECT 'end_join', NULL, NULL, count(*) FROM trips JOIN stations ON stations.id = goal
UNION ALL SELECT 'busiest_bike', bike, NULL, total FROM busiest
UNION ALL SELECT 'busiest_bike_trip', id, NULL, duration FROM trips JOIN busiest USING (bike)
UNION ALL SELECT 'long_trip', id, NULL, duration FROM trips WHERE duration > 10800
UNION ALL SELECT 'bike_count', NULL, NULL, count(DISTINCT bike) FROM trips
