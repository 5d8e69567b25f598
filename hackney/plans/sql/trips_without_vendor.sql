-- Trip ids with no map row.
SELECT id, count(*) AS n_rows FROM trip_records
WHERE id NOT IN (SELECT id FROM trip_vendor_map)
GROUP BY id
