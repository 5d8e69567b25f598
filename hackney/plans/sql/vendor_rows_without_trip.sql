-- Map ids matching no trip, with row count and smallest vendor.
SELECT id, count(*) AS n_rows, min(vendor) AS vendor FROM trip_vendor_map
WHERE id NOT IN (SELECT id FROM trip_records)
GROUP BY id
