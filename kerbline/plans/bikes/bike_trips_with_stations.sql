SELECT trip_id, side, bike_id, duration, station_id, name AS station_name,
       lat, lon, dock_count, landmark
FROM (SELECT *, unnest(['start', 'end']) AS side FROM bike_trips)
JOIN bike_stations ON station_id = if(side = 'start', start_terminal, end_terminal)
