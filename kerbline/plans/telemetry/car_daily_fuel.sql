WITH held AS (
    SELECT car_id, ts, if(isfinite(speed), speed::DOUBLE, 0) AS speed,
           if(isfinite(consumption), consumption::DOUBLE, 0) AS consumption,
           lead(epoch_us(ts)) OVER (PARTITION BY car_id ORDER BY ts, event_id) - epoch_us(ts) AS gap,
           if(gap <= 15000000, gap / 3.6e9, 0) AS hours
    FROM (SELECT DISTINCT * FROM car_events)
)
SELECT car_id, (ts AT TIME ZONE 'UTC')::DATE AS drive_date, sum(speed * hours) AS km,
       sum(consumption * hours) AS litres, sum(if(speed = 0, consumption * hours, 0)) AS standing_litres,
       100 * litres / nullif(km, 0) AS litres_per_100km
FROM held
GROUP BY car_id, drive_date
