WITH ride AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) = 11
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[10] SIMILAR TO '-?\d{1,18}'
               AND f[11] SIMILAR TO '-?\d{1,18}'
               AND f[2] SIMILAR TO 'START|END'
               AND f[3] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[4] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[5] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[6] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[7] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[8] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[9] SIMILAR TO '-?\d{1,4}', false) AS ok
    FROM feed_lines
    WHERE feed = 'ride'
)
SELECT f[1]::BIGINT AS ride_id, f[2] = 'START' AS is_start,
       (if(is_start, f[3], f[4]) || '+00')::TIMESTAMPTZ AS start_time,
       (if(is_start, f[4], f[3]) || '+00')::TIMESTAMPTZ AS end_time,
       coalesce(nullif(f[5], ''), '0')::FLOAT AS start_lon,
       coalesce(nullif(f[6], ''), '0')::FLOAT AS start_lat,
       coalesce(nullif(f[7], ''), '0')::FLOAT AS end_lon,
       coalesce(nullif(f[8], ''), '0')::FLOAT AS end_lat,
       f[9]::SMALLINT AS passenger_cnt, f[10]::BIGINT AS taxi_id, f[11]::BIGINT AS driver_id,
       (f[3] || '+00')::TIMESTAMPTZ AS event_time
FROM ride
WHERE ok
