WITH places AS (
    SELECT request_id, issued_at, try_cast(split_part(body, ',', 1) AS FLOAT) AS lon,
           try_cast(split_part(body, ',', 2) AS FLOAT) AS lat
    FROM taxi_requests
    WHERE kind = 'nearest' AND body SIMILAR TO '-?\d{1,9}(\.\d+)?,[\s\v]*-?\d{1,9}(\.\d+)?'
), ride_log AS (
    SELECT DISTINCT *, if(is_start, start_time, end_time) AS event_time FROM ride_events
), latest AS (
    SELECT * FROM places JOIN ride_log ON event_time <= issued_at
    WHERE lon <> 0
    QUALIFY row_number() OVER (
        PARTITION BY request_id, taxi_id ORDER BY event_time DESC, is_start, ride_id DESC) = 1
), free AS (
    SELECT request_id, taxi_id, end_time AS free_since,
           110.25 * sqrt(pow(lat::DOUBLE - end_lat::DOUBLE, 2)
               + pow((lon::DOUBLE - end_lon::DOUBLE) * cos(end_lat::DOUBLE), 2)) AS km
    FROM latest
    WHERE NOT is_start AND isfinite(end_lon) AND isfinite(end_lat)
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY km, taxi_id))::INT AS place,
       taxi_id, free_since, km
FROM free
QUALIFY place <= 3
