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
)
SELECT f[1]::BIGINT AS trip_id, f[2]::INT AS duration,
       strptime(f[3], '%Y-%m-%d %H:%M') AS start_date, f[4] AS start_station,
       f[5]::BIGINT AS start_terminal,
       strptime(f[6], '%Y-%m-%d %H:%M') AS end_date, f[7] AS end_station,
       f[8]::BIGINT AS end_terminal,
       f[9]::BIGINT AS bike_id, f[10] AS subscription_type, f[11] AS zip_code
FROM bike_trip
WHERE ok
