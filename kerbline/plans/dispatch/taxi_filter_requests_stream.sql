WITH ride_log AS (
    SELECT DISTINCT *, if(is_start, start_time, end_time) AS event_time FROM ride_events
), filters AS (
    SELECT request_id, issued_at, body,
           lead(issued_at) OVER (ORDER BY issued_at, request_id) AS superseded_at
    FROM taxi_requests
    WHERE kind = 'filter' AND (' AND ' || body) SIMILAR TO (
        '( AND (is_start|passenger_cnt|(start|end)_(lon|lat)|age_minutes) (<=?|=|>=?) '
        || '-?\d{1,9}(\.\d+)?)+')
), tested AS (
    SELECT *, 'snapshot' AS phase, (epoch_us(issued_at) - epoch_us(event_time)) // 60000000 AS age
    FROM filters JOIN ride_log ON event_time <= issued_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, taxi_id ORDER BY event_time DESC, is_start, ride_id DESC) = 1
    UNION ALL
    SELECT *, 'live', 0
    FROM filters JOIN ride_log
      ON event_time > issued_at AND event_time <= coalesce(superseded_at, event_time)
), compared AS (
    SELECT *, split_part(term, ' ', 2) AS sign, try_cast(split_part(term, ' ', 3) AS DOUBLE) AS bound,
           CASE split_part(term, ' ', 1)
               WHEN 'is_start' THEN is_start::DOUBLE WHEN 'passenger_cnt' THEN passenger_cnt
               WHEN 'start_lon' THEN start_lon WHEN 'start_lat' THEN start_lat
               WHEN 'end_lon' THEN end_lon WHEN 'end_lat' THEN end_lat ELSE age END AS value
    FROM (SELECT *, unnest(string_split(body, ' AND ')) AS term FROM tested)
)
SELECT request_id, ride_id, is_start, phase, taxi_id, event_time
FROM compared
GROUP BY ALL
HAVING bool_and((NOT isnan(value) AND (contains(sign, '<') AND value < bound
    OR contains(sign, '=') AND value = bound OR contains(sign, '>') AND value > bound)) IS TRUE)
