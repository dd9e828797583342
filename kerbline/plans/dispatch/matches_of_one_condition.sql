-- Takes $issued_at and $replaced_at, and the condition's text in place of the braces.
WITH widened AS (
    SELECT DISTINCT ride_id, is_start, start_time, end_time, passenger_cnt, taxi_id, driver_id,
           COLUMNS('_l(on|at)$')::DOUBLE
    FROM ride_events
), known AS (
    SELECT *, if(is_start, start_time, end_time) AS event_time,
           if(is_start, start_lon, end_lon) AS lon, if(is_start, start_lat, end_lat) AS lat
    FROM widened
), tested AS (
    SELECT *, 'snapshot' AS phase, $issued_at::TIMESTAMPTZ AS watermark
    FROM known
    WHERE event_time <= watermark
    QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY event_time DESC, is_start, ride_id DESC) = 1
    UNION ALL
    SELECT *, 'live', event_time
    FROM known
    WHERE event_time > $issued_at AND event_time <= coalesce($replaced_at, event_time)
)
SELECT ride_id, is_start, phase
FROM tested
WHERE {}
