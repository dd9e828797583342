WITH RECURSIVE places AS (
    SELECT request_id, issued_at, try_cast(split_part(body, ',', 1) AS FLOAT) AS lon,
           try_cast(split_part(body, ',', 2) AS FLOAT) AS lat
    FROM taxi_requests
    WHERE kind = 'nearest' AND body SIMILAR TO '-?\d{1,9}(\.\d+)?,[\s\v]*-?\d{1,9}(\.\d+)?'
), pairs AS (
    SELECT DISTINCT request_id, ride_id, taxi_id, end_time,
           110.25 * sqrt(pow(lat::DOUBLE - end_lat::DOUBLE, 2)
               + pow((lon::DOUBLE - end_lon::DOUBLE) * cos(end_lat::DOUBLE), 2)) AS km
    FROM places JOIN ride_events ON end_time >= issued_at
    WHERE NOT is_start AND isfinite(end_lon) AND isfinite(end_lat)
), active AS (
    SELECT request_id, (SELECT min(later.issued_at) FROM places AS later
                        WHERE later.issued_at > places.issued_at + INTERVAL 15 MINUTES) AS ended_at
    FROM places
    WHERE lon <> 0
), met AS MATERIALIZED (
    SELECT pairs.*, row_number() OVER (PARTITION BY request_id ORDER BY end_time, ride_id) AS turn
    FROM pairs JOIN active USING (request_id)
    WHERE ended_at IS NULL OR end_time < ended_at
), reported AS (
    SELECT * FROM met WHERE turn = 1
    UNION ALL
    SELECT met.*
    FROM reported JOIN met ON met.request_id = reported.request_id AND met.turn > reported.turn
    WHERE met.km < reported.km OR met.end_time > reported.end_time + INTERVAL 8 HOURS
    QUALIFY row_number() OVER (PARTITION BY met.request_id ORDER BY met.turn) = 1
)
SELECT * EXCLUDE (turn) FROM reported
