-- Rows, total fare and mean fare per pickup date.
SELECT CAST(start_ts AS DATE) AS trip_date, count(*) AS n_rows, sum(cost) AS total_cost, avg(cost) AS mean_cost
FROM trip_records GROUP BY 1
