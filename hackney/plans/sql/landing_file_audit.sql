-- Per landed trip or vendor file: counts of line outcomes.
WITH tl AS (
  SELECT file_name, line_no, arrived_at, raw_line, regexp_replace(raw_line, '\r$', '') AS line
  FROM landed_lines WHERE starts_with(file_name, 'trips_')
), ts AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM tl
), tp AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS start_ts,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(f[3] AS TIMESTAMP) END AS end_ts,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS lon_start,
    CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS lat_start,
    CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS lon_end,
    CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS lat_end,
    CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[8] AS DOUBLE) END AS cost
  FROM ts
), tj AS (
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
  FROM tp
),
vl AS (
  SELECT file_name, line_no, arrived_at, raw_line, regexp_replace(raw_line, '\r$', '') AS line
  FROM landed_lines WHERE starts_with(file_name, 'trip_vendors_')
), vs AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM vl
), vp AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS vendor
  FROM vs
), vj AS (
  SELECT *,
    CASE WHEN line = '' THEN 'blank'
         WHEN len(f) <> 2 OR id IS NULL OR vendor IS NULL THEN 'rejected'
         ELSE 'accepted' END AS outcome
  FROM vp
),
o AS (
  SELECT file_name, 'trips' AS kind, arrived_at, outcome FROM tj
  UNION ALL
  SELECT file_name, 'vendors' AS kind, arrived_at, outcome FROM vj
)
SELECT file_name, kind, min(arrived_at) AS arrived_at, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome = 'blank') AS n_blank,
       count(*) FILTER (WHERE outcome = 'header') AS n_header,
       count(*) FILTER (WHERE outcome = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE outcome = 'rejected') AS n_rejected
FROM o GROUP BY file_name, kind
