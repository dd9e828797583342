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
), raw_fare AS (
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
SELECT ride_id,
       CASE WHEN fare.ok IS NULL THEN 'trip_only'
            WHEN trip.ok IS NULL THEN 'fare_only'
            WHEN NOT trip.ok AND NOT fare.ok THEN 'both_malformed'
            WHEN NOT trip.ok THEN 'trip_malformed'
            WHEN NOT fare.ok THEN 'fare_malformed'
            WHEN trip.f[1]::BIGINT <> fare.f[1]::BIGINT OR trip.f[2]::BIGINT <> fare.f[2]::BIGINT
                OR trip.f[6] <> fare.f[4] THEN 'misaligned'
            ELSE 'aligned' END AS status
FROM raw_trip AS trip FULL JOIN raw_fare AS fare USING (ride_id)
