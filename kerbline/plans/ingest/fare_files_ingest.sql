WITH fare AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) = 8
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[2] SIMILAR TO '-?\d{1,18}'
               AND f[3] SIMILAR TO '-?\d{1,18}'
               AND f[4] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[6] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?'
               AND f[7] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?'
               AND f[8] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?', false) AS ok
    FROM feed_lines
    WHERE feed = 'fare'
)
SELECT f[1]::BIGINT AS ride_id, f[2]::BIGINT AS taxi_id, f[3]::BIGINT AS driver_id,
       (f[4] || '+00')::TIMESTAMPTZ AS start_time, f[5] AS payment_type,
       coalesce(nullif(f[6], ''), '0')::DECIMAL(12, 2) AS tip,
       coalesce(nullif(f[7], ''), '0')::DECIMAL(12, 2) AS tolls,
       coalesce(nullif(f[8], ''), '0')::DECIMAL(12, 2) AS total_fare
FROM fare
WHERE ok
