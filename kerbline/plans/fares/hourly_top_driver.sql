WITH sums AS (
    SELECT to_timestamp(floor(epoch_us(start_time) / 36e8) * 3600 + 3600) AS window_end,
           driver_id, sum(coalesce(tip, 0)) AS total
    FROM (SELECT DISTINCT * FROM fare_events)
    GROUP BY ALL
)
SELECT window_end, driver_id, total::DOUBLE AS tips
FROM sums
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY total DESC, driver_id) = 1
