-- Typed rows of the accepted landed vendor lines.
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
