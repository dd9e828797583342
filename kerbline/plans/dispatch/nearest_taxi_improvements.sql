WITH places AS (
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
)
SELECT *
FROM pairs
QUALIFY (km >= min(km) OVER (PARTITION BY request_id ORDER BY end_time, ride_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
