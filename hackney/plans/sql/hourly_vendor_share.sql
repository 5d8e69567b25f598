-- Each vendor's usable trips and share of the hour's usable joined trips.
WITH c AS (
  SELECT CAST(hour(t.start_ts) AS INTEGER) AS hour_of_day, v.vendor, count(*) AS n_trips
  FROM trip_records t JOIN trip_vendor_map v ON t.id = v.id
  WHERE v.vendor IS NOT NULL
    AND t.lon_start <> 0 AND t.lat_start <> 0 AND t.lon_end <> 0 AND t.lat_end <> 0
  GROUP BY 1, 2
)
SELECT hour_of_day, vendor, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY hour_of_day) AS share
FROM c
