-- Valid complaints per lower-cased label.
SELECT coalesce(lower(product), '') AS label, count(*) AS n_rows
FROM complaint_records
WHERE starts_with(received, '201') AND narrative IS NOT NULL AND narrative <> ''
GROUP BY 1
