-- The 20 busiest pickup cells and their share of usable trips.
WITH u AS (
  SELECT * FROM trip_records
  WHERE lon_start <> 0 AND lat_start <> 0 AND lon_end <> 0 AND lat_end <> 0
), c AS (
  SELECT CAST(floor(lon_start * 100) AS BIGINT) AS cell_x, CAST(floor(lat_start * 100) AS BIGINT) AS cell_y,
         count(*) AS n_trips
  FROM u GROUP BY 1, 2
)
SELECT CAST(rank AS INTEGER) AS rank, cell_x, cell_y, n_trips, n_trips / (SELECT count(*) FROM u) AS share
FROM (SELECT *, row_number() OVER (ORDER BY n_trips DESC, cell_x, cell_y) AS rank FROM c)
WHERE rank <= 20
