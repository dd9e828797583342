WITH car AS (
    SELECT regexp_split_to_array(regexp_replace(line, '\r$', ''), '[,;][\s\v]*') AS f,
           coalesce(len(f) = 23
               AND f[8] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[10] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[13] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[20] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[21] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[22] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[23] SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))'
               AND try_strptime(f[23][:19], '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) AS ok
    FROM feed_lines
    WHERE feed = 'car'
)
SELECT f[2] AS event_id, f[1] AS car_id, f[23]::TIMESTAMPTZ AS ts,
       coalesce(nullif(f[21], ''), '0')::FLOAT AS lon,
       coalesce(nullif(f[22], ''), '0')::FLOAT AS lat,
       coalesce(nullif(f[8], ''), '0')::FLOAT AS consumption,
       coalesce(nullif(f[10], ''), '0')::FLOAT AS speed,
       coalesce(nullif(f[13], ''), '0')::FLOAT AS throttle,
       coalesce(nullif(f[20], ''), '0')::FLOAT AS engine_load
FROM car
WHERE ok
