-- Haversine distance (longitude first, radius 6371 km, a capped at 1) and
-- wall-clock duration of every trip row.
WITH r AS (
  SELECT id, start_ts, end_ts,
         radians(lon_start) AS l1, radians(lat_start) AS p1,
         radians(lon_end) AS l2, radians(lat_end) AS p2
  FROM trip_records
), h AS (
  SELECT id, start_ts, end_ts,
         sin((p2 - p1) / 2) * sin((p2 - p1) / 2)
           + cos(p1) * cos(p2) * sin((l2 - l1) / 2) * sin((l2 - l1) / 2) AS a0
  FROM r
), c AS (
  SELECT id, start_ts, end_ts, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a FROM h
)
SELECT id, start_ts,
       2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km,
       date_diff('second', start_ts, end_ts) AS duration_s
FROM c
