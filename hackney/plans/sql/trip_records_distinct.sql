-- Distinct trip rows.
SELECT DISTINCT id, start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost FROM trip_records
