-- Ids with two or more rows, with their number of distinct versions.
WITH v AS (
  SELECT id, start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost, count(*) AS n
  FROM trip_records GROUP BY ALL
)
SELECT id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions FROM v GROUP BY id HAVING sum(n) >= 2
