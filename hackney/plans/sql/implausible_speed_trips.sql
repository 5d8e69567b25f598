-- Distinct usable trip rows faster than 150 km/h.
WITH j AS (
  SELECT DISTINCT * FROM trip_records
), k AS (
  SELECT * FROM j WHERE lon_start <> 0 AND lat_start <> 0 AND lon_end <> 0 AND lat_end <> 0
), h AS (
  SELECT *,
         sin((radians(lat_end) - radians(lat_start)) / 2) * sin((radians(lat_end) - radians(lat_start)) / 2)
           + cos(radians(lat_start)) * cos(radians(lat_end))
             * sin((radians(lon_end) - radians(lon_start)) / 2) * sin((radians(lon_end) - radians(lon_start)) / 2) AS a0
  FROM k
), e AS (
  SELECT *,
         2 * 6371.0 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END)) AS distance_km,
         date_diff('second', start_ts, end_ts) AS duration_s
  FROM h
)
SELECT id, distance_km, duration_s, distance_km / (duration_s / 3600.0) AS speed_kmh
FROM e WHERE duration_s > 0 AND distance_km / (duration_s / 3600.0) > 150
