-- Ids mapped to two or more distinct vendors.
SELECT id, list_sort(list(DISTINCT vendor) FILTER (WHERE vendor IS NOT NULL)) AS vendors, count(*) AS n_rows
FROM trip_vendor_map GROUP BY id
HAVING count(DISTINCT vendor) >= 2
