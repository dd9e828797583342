WITH raw_fare AS (
    SELECT row_number() OVER (ORDER BY line_id) AS ride_id,
           string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) = 11
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[2] SIMILAR TO '-?\d{1,18}'
               AND f[4] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[9] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?'
               AND f[10] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?'
               AND f[11] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?', false) AS ok
    FROM feed_lines
    WHERE feed = 'raw_fare'
)
SELECT ride_id, concat_ws(',', ride_id, f[1], f[2], f[4], f[5], f[9], f[10], f[11]) AS line
FROM raw_fare
WHERE ok
