-- Each vendor's trips after landed trip and vendor lines are merged into the stored tables.
WITH merged_trips AS (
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
  , w AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
      FROM j WHERE outcome = 'accepted'
    ) WHERE rn = 1
  )
  SELECT id, start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost FROM trip_records
  WHERE id NOT IN (SELECT id FROM w)
  UNION ALL
  SELECT id, start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost FROM w
), merged_map AS (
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
  , w AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
      FROM j WHERE outcome = 'accepted'
    ) WHERE rn = 1
  )
  SELECT id, vendor FROM trip_vendor_map WHERE id NOT IN (SELECT id FROM w)
  UNION ALL
  SELECT id, vendor FROM w
), enriched AS (
  WITH j AS (
    SELECT t.*, v.vendor FROM merged_trips t JOIN merged_map v ON t.id = v.id
    WHERE t.lon_start <> 0 AND t.lat_start <> 0 AND t.lon_end <> 0 AND t.lat_end <> 0
  ), h AS (
    SELECT *,
           sin((radians(lat_end) - radians(lat_start)) / 2) * sin((radians(lat_end) - radians(lat_start)) / 2)
             + cos(radians(lat_start)) * cos(radians(lat_end))
               * sin((radians(lon_end) - radians(lon_start)) / 2) * sin((radians(lon_end) - radians(lon_start)) / 2) AS a0
    FROM j
  )
  SELECT id, start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost, vendor,
         2 * 6371.0 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END)) AS distance_km,
         date_diff('second', start_ts, end_ts) AS duration_s
  FROM h
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor ORDER BY distance_km DESC, id, duration_s NULLS LAST) AS place
  FROM enriched WHERE vendor IS NOT NULL
)
SELECT vendor, count(*) AS n_trips, sum(distance_km) AS total_km,
       max(CASE WHEN place = 1 THEN id END) AS longest_id,
       max(CASE WHEN place = 1 THEN distance_km END) AS longest_km,
       max(CASE WHEN place = 1 THEN duration_s END) AS longest_duration_s
FROM ranked GROUP BY vendor
