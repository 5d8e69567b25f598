-- Distinct labels of the documents.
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
), wc AS (
  SELECT term, count(*) AS cnt FROM (SELECT unnest(tokens) AS term FROM t) GROUP BY term
), voc AS (
  SELECT term, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, term) - 1 AS INTEGER) AS term_index
  FROM wc ORDER BY cnt DESC, term LIMIT 128
), occ AS (
  SELECT rid, complaint_id, label, unnest(tokens) AS term FROM t WHERE label <> ''
), dt AS (
  SELECT o.rid, o.complaint_id, o.label, voc.term_index, count(*) AS cnt
  FROM occ o JOIN voc ON o.term = voc.term GROUP BY ALL
), dl AS (
  SELECT rid, complaint_id, label, sum(cnt) AS total FROM dt GROUP BY ALL
), dfq AS (
  SELECT term_index, count(*) AS df FROM dt GROUP BY term_index
), n AS (
  SELECT count(*) AS n FROM v
)
SELECT DISTINCT label FROM dl
