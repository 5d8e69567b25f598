-- Distinct trip rows whose drop-off is not after the pickup.
SELECT id, start_ts, end_ts, date_diff('second', start_ts, end_ts) AS duration_s
FROM (SELECT DISTINCT * FROM trip_records)
WHERE end_ts IS NOT NULL AND end_ts <= start_ts
