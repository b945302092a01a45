-- Files and bytes landing per folder and UTC hour, skipped files included.
SELECT date_trunc('hour', modified_at AT TIME ZONE 'UTC') AS window_start, folder, count(*) AS files,
  sum(size_bytes) AS bytes
FROM landing_files GROUP BY 1, 2
