WITH raw_trip AS (
    SELECT row_number() OVER (ORDER BY line_id) AS ride_id,
           string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) = 14
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[2] SIMILAR TO '-?\d{1,18}'
               AND f[6] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[6], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[7] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[8] SIMILAR TO '-?\d{1,4}'
               AND f[11] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[12] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[13] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[14] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?', false) AS ok
    FROM feed_lines
    WHERE feed = 'raw_trip'
)
SELECT ride_id, is_start, (if(is_start, f[6], f[7]) || '+00')::TIMESTAMPTZ AS event_time,
       concat_ws(',', ride_id, if(is_start, 'START', 'END'), if(is_start, f[6], f[7]),
                 if(is_start, '1970-01-01 00:00:00', f[6]),
                 f[11], f[12], f[13], f[14], f[8], f[1], f[2]) AS line
FROM (SELECT *, unnest([true, false]) AS is_start FROM raw_trip WHERE ok)
