-- Each vendor's three longest distinct usable joined rows.
WITH j AS (
  SELECT DISTINCT t.*, v.vendor FROM trip_records t JOIN trip_vendor_map v ON t.id = v.id
  WHERE v.vendor IS NOT NULL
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
SELECT vendor, CAST(rank AS INTEGER) AS rank, id, distance_km, duration_s FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor
         ORDER BY distance_km DESC, id ASC, duration_s ASC NULLS LAST) AS rank FROM e
) WHERE rank <= 3
