WITH bike_station AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) >= 7
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[3] SIMILAR TO '-?\d{1,9}(\.\d+)?'
               AND f[4] SIMILAR TO '-?\d{1,9}(\.\d+)?'
               AND f[5] SIMILAR TO '-?\d{1,9}', false) AS ok
    FROM feed_lines
    WHERE feed = 'bike_station'
)
SELECT f[1]::BIGINT AS station_id, f[2] AS name, f[3]::DOUBLE AS lat, f[4]::DOUBLE AS lon,
       f[5]::INT AS dock_count, f[6] AS landmark, f[7] AS installation, NULL::VARCHAR AS notes
FROM bike_station
WHERE ok
