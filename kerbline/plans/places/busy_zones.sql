WITH RECURSIVE busy AS (
    SELECT (if(is_start, start_time, end_time) AT TIME ZONE 'UTC')::DATE AS event_date,
           floor((74.05 - abs(if(is_start, start_lon, end_lon)::DOUBLE)) / 0.0014)::INT AS x,
           floor((41 - if(is_start, start_lat, end_lat)::DOUBLE) / 0.00125)::INT AS y,
           count(*) AS event_count
    FROM (SELECT DISTINCT * FROM ride_events)
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
    GROUP BY ALL
    HAVING count(*) >= 20
), reached AS (
    SELECT event_date, x + 250 * y AS cell, event_count AS own_count, x, y, event_count FROM busy
    UNION
    SELECT r.event_date, r.cell, r.own_count, b.x, b.y, b.event_count
    FROM reached AS r JOIN busy AS b
      ON b.event_date = r.event_date AND abs(b.x - r.x) <= 1 AND abs(b.y - r.y) <= 1
)
SELECT event_date, cell, own_count AS event_count, min(x + 250 * y) AS zone_id,
       count(*) AS zone_cells, sum(reached.event_count)::BIGINT AS zone_events
FROM reached
GROUP BY event_date, cell, own_count
