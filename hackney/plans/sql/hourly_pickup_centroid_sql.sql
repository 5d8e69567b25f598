-- Mean pickup position per hour of day over trips joined to their map rows.
SELECT CAST(hour(t.start_ts) AS INTEGER) AS hour_of_day,
       avg(t.lon_start) AS avg_lon,
       avg(t.lat_start) AS avg_lat
FROM trip_records t JOIN trip_vendor_map v ON t.id = v.id
WHERE t.lon_start <> 0 AND t.lat_start <> 0 AND t.lon_end <> 0 AND t.lat_end <> 0
GROUP BY 1
ORDER BY 1
