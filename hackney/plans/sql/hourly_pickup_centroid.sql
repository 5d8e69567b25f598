-- Mean pickup position per hour of day over usable trips.
SELECT CAST(hour(start_ts) AS INTEGER) AS hour_of_day,
       avg(lon_start) AS avg_lon,
       avg(lat_start) AS avg_lat
FROM trip_records
WHERE lon_start <> 0 AND lat_start <> 0 AND lon_end <> 0 AND lat_end <> 0
GROUP BY 1
ORDER BY 1
