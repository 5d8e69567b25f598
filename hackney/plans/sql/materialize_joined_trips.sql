-- Trips joined to their map rows (null vendors kept), usable coordinates only.
SELECT t.id, t.start_ts, t.end_ts, t.lon_start, t.lat_start, t.lon_end, t.lat_end, t.cost, v.vendor
FROM trip_records t JOIN trip_vendor_map v ON t.id = v.id
WHERE t.lon_start <> 0 AND t.lat_start <> 0 AND t.lon_end <> 0 AND t.lat_end <> 0
