-- Every trip, repeats kept.
SELECT * FROM trips
