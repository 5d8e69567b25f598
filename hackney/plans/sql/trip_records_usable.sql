-- Trip rows with all four coordinates present and non-zero.
SELECT id, start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost
FROM trip_records
WHERE lon_start <> 0 AND lat_start <> 0 AND lon_end <> 0 AND lat_end <> 0
