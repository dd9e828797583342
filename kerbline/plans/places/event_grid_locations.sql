WITH located AS (
    SELECT DISTINCT ride_id, is_start,
           if(is_start, start_lon, end_lon) AS lon, if(is_start, start_lat, end_lat) AS lat
    FROM ride_events
), gridded AS (
    SELECT *, floor((74.05 - abs(lon::DOUBLE)) / 0.0014) AS x,
           floor((41 - lat::DOUBLE) / 0.00125) AS y
    FROM located
)
SELECT ride_id, is_start, lon, lat,
       (lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41) IS TRUE AS in_box,
       if(abs(lon) <= 180 AND abs(lat) <= 90, x + 250 * y, NULL)::INT AS cell,
       if(in_box, -(74.05 - 0.0014 * x - 0.0007), NULL)::FLOAT AS centre_lon,
       if(in_box, 41 - 0.00125 * y - 0.000625, NULL)::FLOAT AS centre_lat
FROM gridded
