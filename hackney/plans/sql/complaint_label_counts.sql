-- Valid complaints per lower-cased label and their share.
WITH v AS (
  SELECT complaint_id, received, coalesce(lower(product), '') AS label, narrative
  FROM complaint_records
  WHERE starts_with(received, '201') AND narrative IS NOT NULL AND narrative <> ''
), r AS (
  SELECT *, row_number() OVER () AS rid, regexp_extract_all(lower(narrative), '[a-z]+') AS raw_tokens FROM v
), u AS (
  SELECT rid, unnest(raw_tokens) AS w, unnest(generate_series(1, len(raw_tokens))) AS pos FROM r
), k AS (
  SELECT rid, list(w ORDER BY pos) AS kept FROM u WHERE w NOT IN (SELECT term FROM stop_terms) GROUP BY rid
), t AS (
  SELECT r.* EXCLUDE (raw_tokens), coalesce(k.kept, CAST([] AS VARCHAR[])) AS tokens
  FROM r LEFT JOIN k USING (rid)
)
SELECT label, count(*) AS n_rows, count(*) / (SELECT count(*) FROM v) AS share FROM v GROUP BY label
