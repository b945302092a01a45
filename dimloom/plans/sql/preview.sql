-- The five earliest trips by pickup time.
SELECT * FROM trips
ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zip NULLS FIRST, dropoff_zip, fare_amount NULLS FIRST
LIMIT 5
