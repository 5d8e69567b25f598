-- Usable joined trips per vendor.
SELECT v.vendor, count(*) AS n_trips
FROM trip_records t JOIN trip_vendor_map v ON t.id = v.id
WHERE v.vendor IS NOT NULL
  AND t.lon_start <> 0 AND t.lat_start <> 0 AND t.lon_end <> 0 AND t.lat_end <> 0
GROUP BY v.vendor
