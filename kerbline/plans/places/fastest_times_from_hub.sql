WITH RECURSIVE rides AS (
    SELECT DISTINCT ride_id, epoch_us(end_time) - epoch_us(start_time) AS micros,
           (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INT AS start_cell,
           (floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - end_lat::DOUBLE) / 0.00125))::INT AS end_cell
    FROM ride_events
    WHERE NOT is_start
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
), links AS MATERIALIZED (
    SELECT start_cell, end_cell, avg(micros) / 1e6 AS cost FROM rides WHERE micros > 0 GROUP BY ALL
), best (cell, travel_seconds) USING KEY (cell) AS (
    SELECT 50801, 0::DOUBLE
    UNION ALL
    SELECT end_cell, min(best.travel_seconds + cost)
    FROM best
    JOIN links ON start_cell = best.cell
    LEFT JOIN recurring.best AS known ON known.cell = end_cell
    WHERE known.cell IS NULL OR best.travel_seconds + cost < known.travel_seconds
    GROUP BY end_cell
)
SELECT cell, travel_seconds FROM best
