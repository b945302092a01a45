-- Total fare per pickup zip (not stored).
SELECT pickup_zip, sum(fare_amount) AS total_fare FROM trips GROUP BY pickup_zip
