-- Landed trip lines with usable coordinates, beside every landed vendor line of their id.
WITH landed_trips AS (
  WITH l AS (
    SELECT file_name, line_no, arrived_at, raw_line, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines WHERE starts_with(file_name, 'trips_')
  ), s AS (
    SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM l
  ), p AS (
    SELECT *,
      CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
      CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS start_ts,
      CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(f[3] AS TIMESTAMP) END AS end_ts,
      CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS lon_start,
      CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS lat_start,
      CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS lon_end,
      CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS lat_end,
      CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[8] AS DOUBLE) END AS cost
    FROM s
  ), j AS (
    SELECT *,
      CASE
        WHEN line = '' THEN 'blank'
        WHEN f[1] = 'id' THEN 'header'
        WHEN len(f) <> 8 OR id IS NULL OR start_ts IS NULL OR end_ts IS NULL
          OR lon_start IS NULL OR lat_start IS NULL OR lon_end IS NULL OR lat_end IS NULL OR cost IS NULL
          THEN 'rejected'
        ELSE 'accepted' END AS outcome,
      CASE
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN id IS NULL THEN 'bad_id'
        WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_timestamp'
        ELSE 'bad_number' END AS reason
    FROM p
  )
  SELECT id, start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost, file_name, line_no, arrived_at
  FROM j WHERE outcome = 'accepted'
), landed_vendors AS (
  WITH l AS (
    SELECT file_name, line_no, arrived_at, raw_line, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines WHERE starts_with(file_name, 'trip_vendors_')
  ), s AS (
    SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM l
  ), p AS (
    SELECT *,
      CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
      CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS vendor
    FROM s
  ), j AS (
    SELECT *,
      CASE WHEN line = '' THEN 'blank'
           WHEN len(f) <> 2 OR id IS NULL OR vendor IS NULL THEN 'rejected'
           ELSE 'accepted' END AS outcome
    FROM p
  )
  SELECT id, vendor, file_name, line_no, arrived_at FROM j WHERE outcome = 'accepted'
), joined AS (
  SELECT t.file_name AS trip_file, t.line_no AS trip_line, v.file_name AS vendor_file, v.line_no AS vendor_line,
         t.id, v.vendor, t.start_ts, t.end_ts,
         sin(radians(lat_end - lat_start) / 2) ** 2
           + cos(radians(lat_start)) * cos(radians(lat_end)) * sin(radians(lon_end - lon_start) / 2) ** 2 AS a0
  FROM landed_trips t JOIN landed_vendors v ON t.id = v.id
  WHERE t.lon_start <> 0 AND t.lat_start <> 0 AND t.lon_end <> 0 AND t.lat_end <> 0
)
SELECT trip_file, trip_line, vendor_file, vendor_line, id, vendor, start_ts,
       2 * 6371.0 * atan2(sqrt(least(a0, 1)), sqrt(1 - least(a0, 1))) AS distance_km,
       date_diff('second', start_ts, end_ts) AS duration_s
FROM joined
