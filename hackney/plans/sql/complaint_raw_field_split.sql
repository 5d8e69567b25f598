-- Landed complaint lines split at every comma, quotes ignored.
WITH s AS (
  SELECT file_name, line_no, string_split(raw_line, ',') AS f
  FROM landed_lines WHERE starts_with(file_name, 'complaints_')
)
SELECT file_name, line_no, f[1] AS received, lower(f[2]) AS label, lower(f[3]) AS text
FROM s WHERE len(f) >= 3 AND starts_with(f[1], '201') AND f[3] <> ''
