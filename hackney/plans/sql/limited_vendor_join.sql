-- All trips joined to the first 100 map rows in (id, vendor) order, null vendor first.
WITH m AS (
  SELECT id, vendor FROM trip_vendor_map ORDER BY id ASC, vendor ASC NULLS FIRST LIMIT 100
)
SELECT t.id, t.start_ts, t.end_ts, t.lon_start, t.lat_start, t.lon_end, t.lat_end, t.cost, m.vendor
FROM trip_records t JOIN m ON t.id = m.id
