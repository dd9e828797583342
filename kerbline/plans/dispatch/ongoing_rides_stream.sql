WITH ride_log AS (
    SELECT DISTINCT *, if(is_start, start_time, end_time) AS event_time FROM ride_events
), latest AS (
    SELECT *, (epoch_us(issued_at) - epoch_us(event_time)) // 60000000 AS elapsed_minutes
    FROM taxi_requests JOIN ride_log ON event_time <= issued_at
    WHERE kind = 'ongoing' AND body SIMILAR TO '-?\d{1,9}'
    QUALIFY row_number() OVER (
        PARTITION BY request_id, taxi_id ORDER BY event_time DESC, is_start, ride_id DESC) = 1
)
SELECT request_id, taxi_id, ride_id, driver_id, start_time, elapsed_minutes
FROM latest
WHERE is_start AND elapsed_minutes >= try_cast(body AS INT)
