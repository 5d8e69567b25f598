-- Every (trip row, map row) pair with equal id.
SELECT t.id, t.start_ts, t.end_ts, t.lon_start, t.lat_start, t.lon_end, t.lat_end, t.cost, v.vendor
FROM trip_records t JOIN trip_vendor_map v ON t.id = v.id
