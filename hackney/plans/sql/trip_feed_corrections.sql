-- Accepted landed trip lines whose id is already a trip, beside the rows they replace.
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
), e AS (
  SELECT id, count(*) AS n_existing, min(cost) AS old_cost_min, max(cost) AS old_cost_max,
         max(end_ts) AS old_end_ts_max
  FROM trip_records GROUP BY id
)
SELECT j.file_name, j.line_no, j.id, e.n_existing, e.old_cost_min, e.old_cost_max, e.old_end_ts_max,
       j.cost AS new_cost, j.end_ts AS new_end_ts
FROM j JOIN e ON j.id = e.id
WHERE j.outcome = 'accepted'
