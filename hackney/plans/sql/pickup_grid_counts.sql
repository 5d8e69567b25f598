-- Usable trips per 0.01-degree pickup cell.
SELECT CAST(floor(lon_start * 100) AS BIGINT) AS cell_x, CAST(floor(lat_start * 100) AS BIGINT) AS cell_y,
       count(*) AS n_trips
FROM trip_records
WHERE lon_start <> 0 AND lat_start <> 0 AND lon_end <> 0 AND lat_end <> 0
GROUP BY 1, 2
