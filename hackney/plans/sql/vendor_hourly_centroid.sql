-- Trip count and mean pickup position per vendor and hour of day.
SELECT v.vendor, CAST(hour(t.start_ts) AS INTEGER) AS hour_of_day, count(*) AS n_trips,
       avg(t.lon_start) AS avg_lon, avg(t.lat_start) AS avg_lat
FROM trip_records t JOIN trip_vendor_map v ON t.id = v.id
WHERE v.vendor IS NOT NULL
  AND t.lon_start <> 0 AND t.lat_start <> 0 AND t.lon_end <> 0 AND t.lat_end <> 0
GROUP BY 1, 2
