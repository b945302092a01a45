-- Hourly fare totals per pickup zip (UTC hours).
SELECT date_trunc('hour', tpep_pickup_datetime AT TIME ZONE 'UTC') AS window_start, pickup_zip,
  count(*) AS trips, sum(fare_amount) AS total_fare
FROM trips GROUP BY 1, 2
