-- Rows and mean fare per one-hour window of pickup time.
SELECT date_trunc('hour', start_ts) AS window_start, count(*) AS n_rows, avg(cost) AS mean_cost
FROM trip_records GROUP BY 1
