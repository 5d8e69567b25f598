-- Rows with a null or a zero coordinate per hour of day.
WITH f AS (
  SELECT CAST(hour(start_ts) AS INTEGER) AS hour_of_day,
         (lon_start IS NULL OR lat_start IS NULL OR lon_end IS NULL OR lat_end IS NULL) AS any_null,
         (coalesce(lon_start, 1) = 0 OR coalesce(lat_start, 1) = 0 OR coalesce(lon_end, 1) = 0 OR coalesce(lat_end, 1) = 0) AS any_zero
  FROM trip_records
)
SELECT hour_of_day, count(*) AS n_rows,
       count(*) FILTER (WHERE any_null) AS n_null,
       count(*) FILTER (WHERE NOT any_null AND any_zero) AS n_zero,
       count(*) - count(*) FILTER (WHERE any_null) - count(*) FILTER (WHERE NOT any_null AND any_zero) AS n_usable
FROM f GROUP BY 1
